-- The last run that wrote each trip, or that wrote or overwrote a payment which names it.
with payments_written as (
    select *, lag(trip_id) over (partition by payment_id order by run_number) as former_trip_id
    from (select distinct on (run_number, payment_id) * from taken_payments order by place)
)
select trip_id, max(run_number) as run_number
from (
    select trip_id, run_number from taken_trips
    union all select unnest([trip_id, former_trip_id]), run_number from payments_written
)
group by trip_id
