select trip_id, driver_id, requested_at, driver_status, vehicle_id, driver_vehicle_id,
    coalesce(driver_status <> 'active', true) as was_not_active,
    (vehicle_id <> driver_vehicle_id) is true as used_other_vehicle,
    case
        when valid_from is null then 'no_profile'
        when driver_status is null then 'unknown_status'
        when was_not_active then 'not_active'
        else 'other_vehicle'
    end as reason
from trips_with_driver_version
semi join (from stg_trips where status = 'completed') using (trip_id)
where was_not_active or used_other_vehicle
