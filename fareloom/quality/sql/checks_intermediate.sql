-- Each table gives one row with a column per check, named `column:check`.
select table_name, split_part(name, ':', 1) as column_name, split_part(name, ':', 2) as check_name,
    failures, if(failures = 0, 'pass', 'fail') as status
from (
    unpivot (
        select 'int_trips_enriched' as table_name,
            count(*) - count(columns('^(trip_id|is_surge)$')) as '\1:not_null',
            (select count(*) from (select 1 from int_trips_enriched group by trip_id having count(trip_id) > 1))
                as "trip_id:unique",
            count(dropoff_at - pickup_at) filter (status = 'completed' and trip_duration_minutes is null)
                as "trip_duration_minutes:not_null"
        from int_trips_enriched
        union all by name
        select 'int_surge_thresholds' as table_name,
            count(*) - count(columns('^(p95_surge|p99_surge)$')) as '\1:not_null'
        from int_surge_thresholds
        union all by name
        select 'int_trips_flagged' as table_name,
            count(*) - count(columns('^(trip_id|fraud_signal_score|risk_tier)$')) as '\1:not_null',
            (select count(*) from (select 1 from int_trips_flagged group by trip_id having count(trip_id) > 1))
                as "trip_id:unique",
            count(*) filter (risk_tier not in ('clean', 'low', 'medium', 'high')) as "risk_tier:accepted_values"
        from int_trips_flagged
        union all by name
        select 'int_trips_revenue' as table_name,
            count(*) - count(columns('^(trip_id|revenue_type|payment_availability|is_revenue_realised)$'))
                as '\1:not_null',
            (select count(*) from (select 1 from int_trips_revenue group by trip_id having count(trip_id) > 1))
                as "trip_id:unique",
            count(*) filter (revenue_type not in ('corporate', 'personal')) as "revenue_type:accepted_values",
            count(*) filter (payment_availability not in ('no_payment_record', 'payment_failed', 'payment_success'))
                as "payment_availability:accepted_values"
        from int_trips_revenue
        union all by name
        select 'int_driver_trip_summary' as table_name,
            count(*) - count(columns('^(driver_id|total_trips|is_churned|days_since_last_trip)$'))
                as '\1:not_null',
            (select count(*) from (
                select 1 from int_driver_trip_summary group by driver_id having count(driver_id) > 1
            ))
                as "driver_id:unique"
        from int_driver_trip_summary
        union all by name
        select 'int_driver_activity' as table_name,
            count(*) - count(columns('^(driver_id|total_online_hours|total_online_sessions)$')) as '\1:not_null',
            (select count(*) from (select 1 from int_driver_activity group by driver_id having count(driver_id) > 1))
                as "driver_id:unique"
        from int_driver_activity
        union all by name
        select 'int_rider_lifetime_value' as table_name,
            count(*) - count(columns('^(rider_id)$')) as '\1:not_null',
            (select count(*) from (select 1 from int_rider_lifetime_value group by rider_id having count(rider_id) > 1))
                as "rider_id:unique",
            count(*) filter (completed_trips > 0 and total_spent is null) as "total_spent:not_null",
            count(*) filter (total_trips is not null and is_active is null) as "is_active:not_null"
        from int_rider_lifetime_value
    ) on columns(* exclude (table_name)) into name name value failures
)
