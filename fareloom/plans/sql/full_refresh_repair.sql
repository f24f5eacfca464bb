with differing as (
    select 'stg_trips' as model, trip_id as record_id, updated_at as cursor_after
    from (from stg_trips except from incremental_stg_trips)
    union all select 'stg_payments', payment_id, created_at
    from (from stg_payments except from incremental_stg_payments)
    union all select 'stg_riders', rider_id, created_at
    from (from stg_riders except from incremental_stg_riders)
    union all select 'stg_driver_status_events', event_id, event_timestamp
    from (from stg_driver_status_events except from incremental_stg_driver_status_events)
),
held as (
    select 'stg_trips' as model, trip_id as record_id, updated_at as cursor_before from incremental_stg_trips
    union all select 'stg_payments', payment_id, created_at from incremental_stg_payments
    union all select 'stg_riders', rider_id, created_at from incremental_stg_riders
    union all select 'stg_driver_status_events', event_id, event_timestamp from incremental_stg_driver_status_events
)
select model, record_id, if(held.record_id is null, 'added', 'corrected') as change_type, cursor_before, cursor_after
from differing
left join held using (model, record_id)
