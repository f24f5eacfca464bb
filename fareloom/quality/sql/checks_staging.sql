-- Each table gives one row with a column per check, named `column:check`.
select table_name, split_part(name, ':', 1) as column_name, split_part(name, ':', 2) as check_name,
    failures, if(failures = 0, 'pass', 'fail') as status
from (
    unpivot (
        select 'stg_trips' as table_name,
            count(*) - count(columns('^(.*_id|requested_at|is_corporate|created_at|updated_at)$'))
                as '\1:not_null',
            (select count(*) from (select 1 from stg_trips group by trip_id having count(trip_id) > 1))
                as "trip_id:unique",
            count(*) filter (status not in ('completed', 'cancelled', 'no_show')) as "status:accepted_values",
            count(*) filter (payment_method not in ('card', 'wallet', 'cash')) as "payment_method:accepted_values",
            count(rider_id) filter (rider_id not in (select rider_id from stg_riders)) as "rider_id:relationships",
            count(driver_id) filter (driver_id not in (select driver_id from stg_drivers))
                as "driver_id:relationships",
            count(city_id) filter (city_id not in (select city_id from stg_cities)) as "city_id:relationships"
        from stg_trips
        union all by name
        select 'stg_drivers' as table_name,
            count(*) - count(columns('^(.*_id|onboarding_date|created_at|updated_at)$')) as '\1:not_null',
            (select count(*) from (select 1 from stg_drivers group by driver_id having count(driver_id) > 1))
                as "driver_id:unique",
            count(*) filter (driver_status not in ('active', 'suspended', 'inactive'))
                as "driver_status:accepted_values",
            count(city_id) filter (city_id not in (select city_id from stg_cities)) as "city_id:relationships"
        from stg_drivers
        union all by name
        select 'stg_riders' as table_name,
            count(*) - count(columns('^(rider_id|signup_date|country|created_at)$')) as '\1:not_null',
            (select count(*) from (select 1 from stg_riders group by rider_id having count(rider_id) > 1))
                as "rider_id:unique"
        from stg_riders
        union all by name
        select 'stg_payments' as table_name,
            count(*) - count(columns('^(payment_id|trip_id|currency|created_at)$')) as '\1:not_null',
            (select count(*) from (select 1 from stg_payments group by payment_id having count(payment_id) > 1))
                as "payment_id:unique",
            count(*) filter (payment_status not in ('success', 'failed')) as "payment_status:accepted_values",
            count(*) filter (payment_provider not in ('stripe', 'paypal')) as "payment_provider:accepted_values",
            count(trip_id) filter (trip_id not in (select trip_id from stg_trips)) as "trip_id:relationships"
        from stg_payments
        union all by name
        select 'stg_driver_status_events' as table_name,
            count(*) - count(columns('^(event_id|driver_id|status|event_timestamp)$')) as '\1:not_null',
            (select count(*) from (select 1 from stg_driver_status_events group by event_id having count(event_id) > 1))
                as "event_id:unique",
            count(*) filter (status not in ('online', 'offline')) as "status:accepted_values",
            count(driver_id) filter (driver_id not in (select driver_id from stg_drivers))
                as "driver_id:relationships"
        from stg_driver_status_events
    ) on columns(* exclude (table_name)) into name name value failures
)
