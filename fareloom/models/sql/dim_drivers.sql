select driver_id, onboarding_date, driver_status, city_id, vehicle_id, rating,
    total_trips, completed_trips, cancelled_trips, no_show_trips, total_revenue, avg_trip_duration_minutes,
    completion_rate_pct, first_trip_date, last_trip_date, days_since_last_trip, is_churned,
    online.* exclude (driver_id)
from stg_drivers
left join int_driver_trip_summary using (driver_id)
left join int_driver_activity as online using (driver_id)
