select is_churned, driver_status, count(*) as driver_count,
    round(sum(days_since_last_trip)::bigint * 10 // nullif(count(days_since_last_trip), 0) * 0.1)::decimal(18, 0)
        as avg_days_inactive,
    round(sum(total_trips)::bigint * 100 // nullif(count(total_trips), 0) * 0.01, 1)::decimal(18, 1)
        as avg_lifetime_trips
from stg_drivers
left join int_driver_trip_summary using (driver_id)
group by all
order by is_churned desc nulls last, driver_count desc, driver_status nulls first
