select trip_id, trip.driver_id, trip.vehicle_id, requested_at, valid_from, driver_status,
    profile.city_id as driver_city_id, profile.vehicle_id as driver_vehicle_id, rating as driver_rating
from stg_trips as trip
left join driver_history_backfill as profile on profile.driver_id = trip.driver_id and valid_from <= requested_at
qualify row_number() over (partition by trip_id order by valid_from desc) = 1
