select driver_id,
    round(sum(session_duration_minutes)::bigint * 1000 // 60 * 0.001, 2)::decimal(18, 2) as total_online_hours,
    count(event_id) as total_online_sessions,
    round(sum(session_duration_minutes)::bigint * 1000 // total_online_sessions * 0.001, 2)::decimal(18, 2)
        as avg_session_duration_minutes,
    min(online_at::date) as first_online_date,
    max(online_at::date) as last_online_date
from driver_online_sessions
group by driver_id
