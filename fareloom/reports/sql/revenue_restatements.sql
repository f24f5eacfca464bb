with reported as (
    with stg_trips as (
        select distinct on (trip_id) * exclude (synced_at, place)
        from cleaned_trips where synced_at <= '2025-06-01' order by place
    ),
    stg_payments as (
        select distinct on (payment_id) * exclude (synced_at, place)
        from cleaned_payments where synced_at <= '2025-06-01' order by place
    ),
    payments_per_trip as ({payments_per_trip}),
    int_trips_enriched as ({int_trips_enriched}),
    fct_trips as (select *, requested_at::date as trip_date from ({int_trips_revenue}))
    {daily_city_revenue}
),
both_reports as (
    select *, true as is_old from reported union all select *, false from daily_city_revenue
)
select trip_date, city_id,
    ifnull(max(total_trips) filter (is_old), 0) as reported_trips,
    ifnull(max(total_trips) filter (not is_old), 0) as restated_trips,
    ifnull(max(total_net_revenue) filter (is_old), 0) as reported_net_revenue,
    ifnull(max(total_net_revenue) filter (not is_old), 0) as restated_net_revenue,
    (restated_net_revenue - reported_net_revenue)::decimal(28, 2) as net_revenue_change
from both_reports
where trip_date < '2025-06-01'
group by trip_date, city_id
having reported_trips <> restated_trips or net_revenue_change <> 0
