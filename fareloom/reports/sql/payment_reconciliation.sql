with balances as (
    select trip_id, trip.trip_id is not null as is_known, status as trip_status, actual_fare,
        count(payment_id) as successful_payments, ifnull(sum(amount), 0)::decimal(28, 2) as amount_collected
    from stg_trips as trip
    full join (from stg_payments where payment_status = 'success' and trip_id is not null) using (trip_id)
    group by all
)
select trip_id,
    case
        when not is_known then 'unknown_trip'
        when successful_payments = 0 then if(trip_status = 'completed', 'unpaid', null)
        when successful_payments > 1 then 'charged_twice'
        when amount_collected <> ifnull(actual_fare, 0) then 'amount_differs'
    end as issue,
    trip_status, actual_fare, successful_payments, amount_collected,
    (amount_collected - ifnull(actual_fare, 0))::decimal(28, 2) as difference
from balances
where issue is not null
