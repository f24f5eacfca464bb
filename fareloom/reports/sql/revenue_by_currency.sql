with paid_in as (
    select distinct on (trip_id) trip_id, currency
    from stg_payments
    where payment_status = 'success'
    order by created_at desc nulls last, payment_id desc
)
select date_trunc('month', trip_date)::date as trip_month, city_id, paid_in.currency, count(*) as paid_trips,
    count(*) filter (gross_revenue is null) as trips_without_fare,
    coalesce(sum(gross_revenue), 0)::decimal(28, 2) as total_gross_revenue,
    coalesce(sum(gross_revenue - net_revenue), 0)::decimal(28, 2) as total_fees,
    coalesce(sum(net_revenue), 0)::decimal(28, 2) as total_net_revenue,
    coalesce(sum(payment_fee) filter (gross_revenue is null), 0)::decimal(28, 2) as fees_without_fare
from fct_trips
join paid_in using (trip_id)
where is_revenue_realised
group by all
