select *
from (
    select 'stg_trips', trip_id, 'rider_id', rider_id from stg_trips anti join stg_riders using (rider_id)
    union all select 'stg_trips', trip_id, 'driver_id', driver_id from stg_trips anti join stg_drivers using (driver_id)
    union all select 'stg_trips', trip_id, 'city_id', city_id from stg_trips anti join stg_cities using (city_id)
    union all select 'stg_drivers', driver_id, 'city_id', city_id from stg_drivers anti join stg_cities using (city_id)
    union all select 'stg_payments', payment_id, 'trip_id', trip_id
    from stg_payments anti join stg_trips using (trip_id)
    union all select 'stg_driver_status_events', event_id, 'driver_id', driver_id
    from stg_driver_status_events anti join stg_drivers using (driver_id)
) as orphans(table_name, record_id, column_name, missing_id)
where missing_id is not null
