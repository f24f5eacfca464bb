select trip_id, 0::bigint as trip_duration_minutes, pickup_at, dropoff_at
from stg_trips
where status = 'completed' and pickup_at < dropoff_at and dropoff_at < pickup_at + interval 60 seconds
