select payment_provider, count(payment_status) as total_payments,
    count(*) filter (payment_status = 'failed') as failed_payments,
    round(failed_payments * 100000 // nullif(total_payments, 0) * 0.001, 2)::decimal(18, 2) as failure_rate_pct
from payments_per_trip
semi join stg_trips using (trip_id)
group by payment_provider
having total_payments > 0
