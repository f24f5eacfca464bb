select distinct on (driver_id) driver_id, status, event_id as last_event_id, event_timestamp as last_event_at,
    max(event_timestamp) filter (status = 'online') over (partition by driver_id) as last_online_at
from cleaned_status_events
where driver_id is not null and event_timestamp is not null and status in ('online', 'offline')
order by event_timestamp desc, event_id desc, status = 'online' desc
