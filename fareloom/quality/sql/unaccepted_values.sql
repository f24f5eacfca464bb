with trips as (
    select 'trips_raw' as table_name, status, payment_method from trips_raw
    union all select 'stg_trips', status, payment_method from stg_trips
),
drivers as (
    select 'drivers_raw' as table_name, driver_status from drivers_raw
    union all select 'stg_drivers', driver_status from stg_drivers
),
payments as (
    select 'payments_raw' as table_name, payment_status, payment_provider from payments_raw
    union all select 'stg_payments', payment_status, payment_provider from stg_payments
),
reports as (
    select 'driver_status_events_raw' as table_name, status from driver_status_events_raw
    union all select 'stg_driver_status_events', status from stg_driver_status_events
)
select *, count(*) as n_records
from (
    select table_name, 'status', status from trips where status not in ('completed', 'cancelled', 'no_show')
    union all select table_name, 'payment_method', payment_method
    from trips where payment_method not in ('card', 'wallet', 'cash')
    union all select table_name, 'driver_status', driver_status
    from drivers where driver_status not in ('active', 'suspended', 'inactive')
    union all select table_name, 'payment_status', payment_status
    from payments where payment_status not in ('success', 'failed')
    union all select table_name, 'payment_provider', payment_provider
    from payments where payment_provider not in ('stripe', 'paypal')
    union all select table_name, 'status', status from reports where status not in ('online', 'offline')
) as found(table_name, column_name, found_value)
group by all
