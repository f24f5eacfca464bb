with per_rider as (
    select rider_id,
        count(*) as total_trips,
        count(*) filter (status = 'completed') as completed_trips,
        count(*) filter (status = 'cancelled') as cancelled_trips,
        sum(if(status = 'completed', actual_fare, 0))::decimal(28, 2) as total_spent,
        round((total_spent * 1000)::bigint // nullif(count(actual_fare) filter (status = 'completed'), 0) * 0.001, 2)
            ::decimal(18, 2) as avg_fare_per_trip,
        min(requested_at::date) as first_trip_date,
        max(requested_at::date) as last_trip_date
    from stg_trips
    group by rider_id
)
select * exclude (created_at, as_of),
    as_of - last_trip_date as days_since_last_trip,
    (last_trip_date >= as_of - 30) is true as is_active,
    first_trip_date - signup_date::date as days_to_first_trip
from (select *, (select as_of from reporting_date) as as_of from stg_riders)
left join per_rider using (rider_id)
