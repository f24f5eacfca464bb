select revenue_type, count(*) as total_trips, sum(kept)::decimal(28, 2) as total_net_revenue,
    round((sum(kept) * 1000)::bigint // nullif(count(kept), 0) * 0.001, 2)::decimal(18, 2) as avg_net_revenue_per_trip
from (select revenue_type, if(is_revenue_realised, net_revenue, null) as kept from fct_trips)
group by all
