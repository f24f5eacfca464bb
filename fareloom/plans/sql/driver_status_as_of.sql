select as_of, driver_id, driver_status, city_id, vehicle_id, rating, valid_from
from (values (timestamp '2025-05-15'), (timestamp '2025-06-15')) as moments(as_of)
join drivers_snapshot on valid_from <= as_of and as_of < ifnull(valid_to, timestamp 'infinity')
