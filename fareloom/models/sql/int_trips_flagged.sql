select trip_id, rider_id, driver_id, city_id, city_name, status, actual_fare, surge_multiplier,
    trip_duration_minutes, requested_at, payment_status,
    (10 < surge_multiplier or surge_limit < surge_multiplier) is true as is_extreme_surge,
    (status = 'completed' and payment_status = 'failed') is true as is_completed_with_failed_payment,
    (payment_count >= 2) is true as has_duplicate_payment,
    (status = 'completed' and trip_duration_minutes not between 2 and 480) is true as is_suspicious_duration,
    (status = 'completed' and (actual_fare is null or actual_fare = 0)) is true as is_zero_fare_completed,
    list_sum([
        is_extreme_surge, is_completed_with_failed_payment, has_duplicate_payment,
        is_suspicious_duration, is_zero_fare_completed
    ]::int[])::bigint as fraud_signal_score,
    ['clean', 'low', 'medium', 'high', 'high', 'high'][fraud_signal_score + 1] as risk_tier
from trips_with_surge_limit
left join payments_per_trip using (trip_id)
