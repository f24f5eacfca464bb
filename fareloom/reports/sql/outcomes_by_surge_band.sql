select list_max(list_filter([0, 1, 1.01, 1.25, 1.5, 2, 3], lambda bound: bound::double <= surge_multiplier))::double
        as surge_from,
    count(*) as total_trips,
    count(*) filter (status = 'completed') as completed_trips,
    count(*) filter (status = 'cancelled') as cancelled_trips,
    count(*) filter (status = 'no_show') as no_show_trips,
    round(completed_trips * 100000 // total_trips * 0.001, 2)::decimal(18, 2) as completion_rate_pct,
    (sum(surge_revenue_impact) filter (status = 'completed'))::decimal(28, 2) as surge_revenue,
    (sum(estimated_fare) filter (status in ('cancelled', 'no_show')))::decimal(28, 2) as quotes_lost
from int_trips_enriched
group by surge_from
order by surge_from nulls first
