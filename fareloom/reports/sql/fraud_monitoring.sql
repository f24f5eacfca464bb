select risk_tier, count(*) as trip_count,
    count(*) filter (is_extreme_surge) as extreme_surge_count,
    count(*) filter (is_completed_with_failed_payment) as failed_payment_count,
    count(*) filter (has_duplicate_payment) as duplicate_payment_count,
    count(*) filter (is_suspicious_duration) as suspicious_duration_count,
    count(*) filter (is_zero_fare_completed) as zero_fare_count
from int_trips_flagged
group by all
order by trip_count desc, risk_tier
