select table_name, record_id, column_name
from (
    unpivot (
        select 'stg_trips' as table_name, trip_id as record_id,
            columns('^(rider_id|driver_id|vehicle_id|city_id|requested_at|is_corporate|created_at|updated_at)$') is null
        from stg_trips
        union all by name
        select 'stg_drivers' as table_name, driver_id as record_id,
            columns('^(onboarding_date|city_id|vehicle_id|created_at|updated_at)$') is null
        from stg_drivers
        union all by name
        select 'stg_riders' as table_name, rider_id as record_id,
            columns('^(signup_date|country|created_at)$') is null
        from stg_riders
        union all by name
        select 'stg_payments' as table_name, payment_id as record_id,
            columns('^(trip_id|currency|created_at)$') is null
        from stg_payments
        union all by name
        select 'stg_driver_status_events' as table_name, event_id as record_id,
            columns('^(driver_id|status|event_timestamp)$') is null
        from stg_driver_status_events
    ) on columns(* exclude (table_name, record_id)) into name column_name value is_missing
)
where is_missing
