with session_hours as (
    select city_id, driver_id, online_at, offline_at,
        unnest(range(date_trunc('hour', online_at), offline_at, interval 1 hour)) as hour_start
    from driver_online_sessions
    join stg_drivers using (driver_id)
),
supply as (
    select city_id, hour_start, count(distinct driver_id) as drivers_online,
        (sum(epoch_us(least(offline_at, hour_start + interval 1 hour)) - epoch_us(greatest(online_at, hour_start)))
            // 1000000)::bigint as online_seconds
    from session_hours
    group by all
),
demand as (
    select city_id, date_trunc('hour', requested_at) as hour_start,
        count(*) as trips_requested, count(*) filter (surge_multiplier > 1) as surge_trips
    from stg_trips
    group by all
)
select city_id, hour_start, coalesce(columns(* exclude (city_id, hour_start)), 0)
from (from supply full join demand using (city_id, hour_start))
where city_id is not null and hour_start is not null
