select 'trips_raw' as source_table, synced_at, updated_at as loaded_at from trips_raw
union all select 'drivers_raw', synced_at, updated_at from drivers_raw
union all select 'riders_raw', synced_at, created_at from riders_raw
union all select 'payments_raw', synced_at, created_at from payments_raw
union all select 'driver_status_events_raw', synced_at, event_timestamp from driver_status_events_raw
