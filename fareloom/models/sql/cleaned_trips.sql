-- Every version of a trip; the lowest `place` wins.
select *, row_number() over (
    partition by trip_id
    order by updated_at desc, rider_id desc, driver_id desc, vehicle_id desc, city_id desc,
        requested_at desc, pickup_at desc, dropoff_at desc, status desc, estimated_fare desc, actual_fare desc,
        surge_multiplier desc, payment_method desc, is_corporate desc, created_at desc
) as place
from (
    select * replace (
        lower(status) as status, lower(payment_method) as payment_method, surge_multiplier::double as surge_multiplier,
        estimated_fare::decimal(18, 2) as estimated_fare, actual_fare::decimal(18, 2) as actual_fare
    )
    from trips_raw
    where trip_id is not null
)
