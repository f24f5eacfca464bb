with earnings as (
    select trip.city_id, date_trunc('month', requested_at)::date as trip_month, driver_id, driver_status, rating,
        count(*) as completed_trips, sum(actual_fare)::decimal(28, 2) as total_revenue
    from stg_trips as trip
    join stg_drivers using (driver_id)
    where status = 'completed' and trip.city_id is not null and requested_at is not null and actual_fare is not null
    group by all
)
select city_id, trip_month,
    (row_number() over (partition by city_id, trip_month order by total_revenue desc, driver_id))::int as driver_rank,
    driver_id, completed_trips, total_revenue, driver_status, rating
from earnings
qualify driver_rank <= 10
