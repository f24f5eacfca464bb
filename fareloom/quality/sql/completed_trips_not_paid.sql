select trip_id, status as trip_status, payment_status,
    if(payment_status = 'failed', 'payment_failed', null) as payment_availability
from stg_trips
join payments_per_trip using (trip_id)
where status = 'completed' and payment_status <> 'success'
