select is_surge, count(*) as total_trips,
    round((sum(surge) * 1000)::bigint // nullif(count(surge), 0) * 0.001, 2)::decimal(18, 2) as avg_surge_multiplier,
    sum(extra)::decimal(28, 2) as total_surge_revenue,
    round((sum(extra) * 1000)::bigint // nullif(count(extra), 0) * 0.001, 2)::decimal(18, 2) as avg_surge_per_trip
from (
    select is_surge, surge_multiplier::decimal(18, 2) as surge, surge_revenue_impact as extra
    from int_trips_enriched
    where status = 'completed'
)
group by all
