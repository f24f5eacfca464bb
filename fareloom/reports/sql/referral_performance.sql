select nullif(lower(regexp_replace(referral_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') as code,
    count(*) as riders, count(*) filter (total_trips > 0) as riders_with_trip,
    count(*) filter (is_active) as active_riders, sum(total_spent)::decimal(28, 2) as total_spent,
    round(sum(days_to_first_trip)::bigint * 100 // nullif(count(days_to_first_trip), 0) * 0.01, 1)::decimal(18, 1)
        as avg_days_to_first_trip
from dim_riders
group by all
