select trip_id, trip.rider_id, trip.driver_id, trip.city_id, trip.requested_at::date as trip_date, trip_status,
    trip.payment_method, trip.is_corporate, trip.surge_multiplier, trip.is_surge,
    trip.requested_at, pickup_at, dropoff_at, trip.trip_duration_minutes,
    estimated_fare, trip.actual_fare, trip.base_fare, trip.surge_revenue_impact,
    gross_revenue, net_revenue, payment_fee, revenue_type,
    money.payment_status, payment_provider, payment_availability, is_revenue_realised, currency,
    is_extreme_surge, is_completed_with_failed_payment, has_duplicate_payment, is_suspicious_duration,
    is_zero_fare_completed, fraud_signal_score, risk_tier, created_at, updated_at
from int_trips_enriched as trip
join int_trips_revenue as money using (trip_id)
join int_trips_flagged using (trip_id)
