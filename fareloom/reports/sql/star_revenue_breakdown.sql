select date_trunc('month', trip_date)::date as trip_month, city_name, driver_status, is_active as rider_is_active,
    count(*) as total_trips, count(*) filter (is_revenue_realised) as paid_trips, count(distinct rider_id) as riders,
    (sum(net_revenue) filter (is_revenue_realised))::decimal(28, 2) as total_net_revenue
from fct_trips
left join dim_cities using (city_id)
left join stg_drivers using (driver_id)
left join dim_riders using (rider_id)
group by all
