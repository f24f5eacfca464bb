select trip_id, rider_id, driver_id, city_id, city_name, city_country, status as trip_status,
    is_corporate, payment_method, requested_at, surge_multiplier, is_surge,
    if(is_corporate, 'corporate', 'personal') as revenue_type,
    payment_id, payment_status, payment_provider, currency,
    if(
        payment_count is null, 'no_payment_record',
        if(payment_status in ('success', 'failed'), 'payment_' || payment_status, null)
    ) as payment_availability,
    actual_fare as gross_revenue,
    ifnull(paid.payment_fee, 0) as payment_fee,
    if(payment_status = 'success', actual_fare - ifnull(paid.payment_fee, 0), 0)::decimal(18, 2) as net_revenue,
    (status = 'completed' and payment_status = 'success') is true as is_revenue_realised,
    surge_revenue_impact, base_fare
from int_trips_enriched
left join payments_per_trip as paid using (trip_id)
