select * exclude (city_id, city_name, status, actual_fare, surge_multiplier, trip_duration_minutes, payment_status)
from int_trips_flagged
where fraud_signal_score >= 2
