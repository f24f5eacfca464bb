select city_id, date_trunc('hour', requested_at) as hour_start, count(*) as total_trips,
    count(*) filter (status = 'completed') as completed_trips,
    count(*) filter (status = 'cancelled') as cancelled_trips,
    count(*) filter (status = 'no_show') as no_show_trips,
    count(*) filter (surge_multiplier > 1) as surge_trips, max(surge_multiplier) as max_surge
from stg_trips
where city_id is not null and requested_at is not null
group by all
