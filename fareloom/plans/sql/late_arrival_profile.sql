with landed as (
    select 'trips_raw' as source_table, synced_at, updated_at as cursor_time from trips_raw where trip_id is not null
    union all select 'payments_raw', synced_at, created_at from payments_raw where payment_id is not null
    union all select 'riders_raw', synced_at, created_at from riders_raw where rider_id is not null
    union all select 'driver_status_events_raw', synced_at, event_timestamp
    from driver_status_events_raw where event_id is not null
),
marked as (
    select *, max(cursor_time) over (
        partition by source_table order by epoch_us(synced_at) range between unbounded preceding and 1 preceding
    ) as mark
    from landed
)
select source_table, synced_at::date as sync_date,
    count(*) as rows_landed,
    count(*) - count(cursor_time) as rows_without_cursor,
    count(*) filter (cursor_time <= mark) as rows_behind,
    count(*) filter (cursor_time + interval 72 hours <= mark) as rows_beyond_lookback,
    max(date_sub('second', cursor_time, mark)) filter (cursor_time <= mark) as max_lag_seconds
from marked
group by all
