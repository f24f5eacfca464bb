select driver_id,
    count(*) as total_trips,
    count(*) filter (status = 'completed') as completed_trips,
    count(*) filter (status = 'cancelled') as cancelled_trips,
    count(*) filter (status = 'no_show') as no_show_trips,
    sum(if(status = 'completed', actual_fare, 0))::decimal(28, 2) as total_revenue,
    round((sum(trip_duration_minutes) * 1000)::bigint // nullif(count(trip_duration_minutes), 0) * 0.001, 2)
        ::decimal(18, 2) as avg_trip_duration_minutes,
    min(requested_at::date) as first_trip_date,
    max(requested_at::date) as last_trip_date,
    min(as_of - requested_at::date) as days_since_last_trip,
    (days_since_last_trip >= 31) is true as is_churned,
    round(completed_trips * 100000 // total_trips * 0.001, 2)::decimal(18, 2) as completion_rate_pct
from (select *, (select as_of from reporting_date) as as_of from int_trips_enriched)
group by driver_id
