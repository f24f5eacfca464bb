with series as (
    select city_id, date_day, city_name, ifnull(total_trips, 0) as total_trips,
        ifnull(total_net_revenue, 0) as net_revenue
    from (select city_id, city_name, unnest((select list(date_day) from dim_dates)) as date_day from dim_cities)
    left join (select *, trip_date as date_day from daily_city_revenue) using (city_id, date_day)
)
select *,
    (sum(net_revenue) over (partition by city_id order by date_day range interval 6 days preceding))::decimal(28, 2)
        as net_revenue_7_days,
    (sum(net_revenue) over (partition by city_id order by date_day))::decimal(28, 2) as net_revenue_to_date
from series
