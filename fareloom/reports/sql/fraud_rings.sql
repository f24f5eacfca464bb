with recursive links as (
    select rider_id, driver_id, count(*) as trips
    from int_trips_flagged
    where fraud_signal_score > 0 and rider_id is not null and driver_id is not null
    group by all
    having trips >= 2
),
steps as (
    select 'driver' as member_type, driver_id as member_id, 'rider' as next_type, rider_id as next_id from links
    union all select 'rider', rider_id, 'driver', driver_id from links
),
reached as (
    select driver_id as origin, 'driver' as member_type, driver_id as member_id from links
    union
    select origin, next_type, next_id from reached join steps using (member_type, member_id)
),
members as (
    select member_type, member_id, min(origin) as ring_id from reached group by all
)
select *,
    count(*) filter (member_type = 'rider') over ring as ring_riders,
    count(*) filter (member_type = 'driver') over ring as ring_drivers,
    (sum((select sum(trips) from links where member_type = 'rider' and rider_id = member_id)) over ring)::bigint
        as ring_flagged_trips
from members
window ring as (partition by ring_id)
