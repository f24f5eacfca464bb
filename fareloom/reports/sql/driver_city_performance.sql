with totals as (
    select driver_id, city_id, count(*) as total_trips,
        count(*) filter (trip_status = 'completed') as completed_trips,
        count(*) filter (is_revenue_realised) as paid_trips,
        (sum(gross_revenue) filter (is_revenue_realised))::decimal(28, 2) as total_gross_revenue,
        (sum(net_revenue) filter (is_revenue_realised))::decimal(28, 2) as total_net_revenue
    from fct_trips
    where driver_id is not null and city_id is not null
    group by all
)
select *,
    round(completed_trips * 100000 // total_trips * 0.001, 2)::decimal(18, 2) as completion_rate_pct,
    round(total_trips * 100000 // (sum(total_trips) over (partition by driver_id))::bigint * 0.001, 2)::decimal(18, 2)
        as trip_share_pct
from totals
