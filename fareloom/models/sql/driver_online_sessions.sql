select event_id, driver_id, online_at, offline_at, date_sub('minute', online_at, offline_at) as session_duration_minutes
from (
    select *, event_timestamp as online_at, min(event_timestamp) over later_events as offline_at
    from stg_driver_status_events
    where event_timestamp is not null
    window later_events as (
        partition by driver_id order by event_timestamp, event_id rows between 1 following and unbounded following
    )
)
where online_at < offline_at and status = 'online'
