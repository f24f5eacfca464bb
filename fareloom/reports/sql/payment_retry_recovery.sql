with first_attempts as (
    select *, count(*) over later as retries,
        min(created_at) filter (payment_status = 'success') over later as recovered_at
    from stg_payments
    where trip_id is not null and created_at is not null
    window later as (
        partition by trip_id order by created_at, payment_id rows between 1 following and unbounded following
    )
    qualify row_number() over (partition by trip_id order by created_at, payment_id) = 1
)
select created_at::date as attempt_date, payment_provider, count(*) as trips,
    count(*) filter (payment_status = 'failed') as first_failed,
    count(*) filter (payment_status = 'failed' and retries > 0) as retried,
    count(recovered_at) filter (payment_status = 'failed') as recovered,
    max(date_sub('minute', created_at, recovered_at)) filter (payment_status = 'failed') as max_recovery_minutes
from first_attempts
group by all
