select trip_id, count(*) as payment_count, max(columns(* exclude (trip_id)))
from (select * exclude (created_at) rename (amount as payment_amount, fee as payment_fee) from stg_payments)
group by trip_id
