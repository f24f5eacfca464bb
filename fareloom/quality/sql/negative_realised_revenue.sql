select trip_id, net_revenue from int_trips_revenue where is_revenue_realised and gross_revenue < payment_fee
