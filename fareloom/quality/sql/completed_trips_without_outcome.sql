select trip_id, trip_date, payment_method, payment_availability, gross_revenue
from fct_trips
anti join (select trip_id from stg_payments where payment_status is not null) using (trip_id)
where trip_status = 'completed'
