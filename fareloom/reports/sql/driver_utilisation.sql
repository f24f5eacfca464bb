with online as (
    select driver_id, count(*) as sessions, sum(session_duration_minutes)::bigint as online_minutes
    from driver_online_sessions
    group by driver_id
),
busy as (
    select trip.driver_id, count(distinct event_id) as sessions_with_trip, count(event_id) as trips_in_session,
        count(*) - count(event_id) as trips_outside_session,
        (sum(trip_duration_minutes) filter (event_id is not null))::bigint as busy_minutes
    from int_trips_enriched as trip
    left join driver_online_sessions as session
        on session.driver_id = trip.driver_id and online_at <= requested_at and requested_at < offline_at
    where requested_at is not null
    group by trip.driver_id
)
select *, round(busy_minutes * 100000 // nullif(online_minutes, 0) * 0.001, 2)::decimal(18, 2) as utilisation_pct
from (select coalesce(columns(*), 0) from (from online full join busy using (driver_id)) where driver_id is not null)
