select is_active, count(*) as rider_count,
    round((sum(total_spent) * 1000)::bigint // nullif(count(total_spent), 0) * 0.001, 2)::decimal(18, 2)
        as avg_lifetime_spend,
    round(sum(completed_trips)::bigint * 100 // count(*) * 0.01, 1)::decimal(18, 1) as avg_completed_trips,
    round(sum(days_to_first_trip)::bigint * 10 // nullif(count(days_to_first_trip), 0) * 0.1)::decimal(18, 0)
        as avg_days_to_first_trip
from dim_riders
where total_trips > 0
group by all
