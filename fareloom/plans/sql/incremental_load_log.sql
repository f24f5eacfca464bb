with taken as (
    select 'stg_trips' as model, run_number, trip_id as id, updated_at as cursor_time from taken_trips
    union all select 'stg_payments', run_number, payment_id, created_at from taken_payments
    union all select 'stg_riders', run_number, rider_id, created_at from taken_riders
    union all select 'stg_driver_status_events', run_number, event_id, event_timestamp from taken_status_events
),
loads as (
    select unnest(['stg_trips', 'stg_payments', 'stg_riders', 'stg_driver_status_events']) as model, run_number as run
    from monthly_runs
)
select model, run as run_number,
    max(cursor_time) filter (taken.run_number < run) as mark,
    count(id) filter (taken.run_number = run) as rows_taken,
    count(distinct id) filter (first_run = run) as keys_inserted,
    count(distinct id) filter (taken.run_number = run and first_run < run) as keys_replaced,
    count(distinct id) filter (first_run <= run) as rows_after
from loads
left join (select *, min(run_number) over (partition by model, id) as first_run from taken) as taken using (model)
group by model, run
