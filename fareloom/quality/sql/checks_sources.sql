-- Each table gives one row with a column per check, named `column:check`.
select table_name, split_part(name, ':', 1) as column_name, split_part(name, ':', 2) as check_name,
    failures, if(failures = 0, 'pass', 'fail') as status
from (
    unpivot (
        select 'trips_raw' as table_name,
            count(*) - count(columns('^(.*_id|requested_at|created_at|updated_at)$')) as '\1:not_null',
            count(*) filter (status not in ('completed', 'cancelled', 'no_show')) as "status:accepted_values",
            count(*) filter (payment_method not in ('card', 'wallet', 'cash')) as "payment_method:accepted_values"
        from trips_raw
        union all by name
        select 'cities_raw' as table_name,
            count(*) - count(columns('^(city_id|city_name)$')) as '\1:not_null'
        from cities_raw
        union all by name
        select 'drivers_raw' as table_name,
            count(*) - count(columns('^(.*_id|onboarding_date|created_at|updated_at)$')) as '\1:not_null',
            (select count(*) from (select 1 from drivers_raw group by driver_id having count(driver_id) > 1))
                as "driver_id:unique",
            count(*) filter (driver_status not in ('active', 'suspended', 'inactive'))
                as "driver_status:accepted_values"
        from drivers_raw
        union all by name
        select 'riders_raw' as table_name,
            count(*) - count(columns('^(rider_id|signup_date|created_at)$')) as '\1:not_null'
        from riders_raw
        union all by name
        select 'payments_raw' as table_name,
            count(*) - count(columns('^(payment_id|trip_id|created_at)$')) as '\1:not_null',
            count(*) filter (payment_status not in ('success', 'failed')) as "payment_status:accepted_values",
            count(*) filter (payment_provider not in ('stripe', 'paypal')) as "payment_provider:accepted_values"
        from payments_raw
        union all by name
        select 'driver_status_events_raw' as table_name,
            count(*) - count(columns('^(event_id|driver_id|event_timestamp)$')) as '\1:not_null',
            (select count(*) from (select 1 from driver_status_events_raw group by event_id having count(event_id) > 1))
                as "event_id:unique",
            count(*) filter (status not in ('online', 'offline')) as "status:accepted_values"
        from driver_status_events_raw
    ) on columns(* exclude (table_name)) into name name value failures
)
