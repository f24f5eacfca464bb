-- Fares are split in whole cents and hundredths, adding half the divisor to round.
with in_cents as (
    select *, (actual_fare * 100)::bigint as cents, nullif(round(surge_multiplier * 100)::bigint, 0) as factor
    from stg_trips
)
select trip_id, rider_id, driver_id, vehicle_id, city_id, city_name, country as city_country,
    requested_at, pickup_at, dropoff_at, created_at, updated_at, status, payment_method, is_corporate,
    if(status = 'completed' and pickup_at < dropoff_at, date_sub('minute', pickup_at, dropoff_at), null)
        as trip_duration_minutes,
    estimated_fare, actual_fare, surge_multiplier, 1 < surge_multiplier as is_surge,
    (sign(cents * factor) * ((abs(200 * cents) + abs(factor)) // abs(2 * factor)) * 0.01)::decimal(18, 2) as base_fare,
    (
        sign(cents * (factor - 100)) * sign(factor)
        * ((abs(2 * cents * (factor - 100)) + abs(factor)) // abs(2 * factor)) * 0.01
    )::decimal(18, 2) as surge_revenue_impact
from in_cents
left join stg_cities using (city_id)
