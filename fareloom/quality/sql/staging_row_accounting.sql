with counts(source_table, raw_rows, keyed, versions, staged_rows) as (
    select 'trips_raw', (select count(*) from trips_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_trips
    union all select 'payments_raw', (select count(*) from payments_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_payments
    union all select 'riders_raw', (select count(*) from riders_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_riders
    union all select 'drivers_raw', (select count(*) from drivers_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_drivers
    union all select 'cities_raw', (select count(*) from cities_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_cities
    union all select 'driver_status_events_raw', (select count(*) from driver_status_events_raw), count(*),
        count(distinct row(*columns(* exclude (synced_at, place)))), count(*) filter (place = 1)
    from cleaned_status_events
)
select source_table, raw_rows, raw_rows - keyed as rows_without_key, keyed - versions as repeated_rows,
    versions - staged_rows as superseded_rows, staged_rows
from counts
