select trip_date, city_id, count(*) as total_trips, count(*) filter (is_revenue_realised) as paid_trips,
    (sum(net_revenue) filter (is_revenue_realised))::decimal(28, 2) as total_net_revenue,
    (sum(gross_revenue) filter (is_revenue_realised))::decimal(28, 2) as total_gross_revenue
from fct_trips
group by all
order by trip_date desc, total_trips desc, city_id nulls first
