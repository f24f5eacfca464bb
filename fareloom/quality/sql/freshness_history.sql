with check_times as (
    select source_table, unnest(generate_series(
        date_trunc('hour', min(synced_at) - interval 1 microsecond) + interval 1 hour,
        date_trunc('hour', max(synced_at) - interval 1 microsecond) + interval 1 hour,
        interval 1 hour
    )) as checked_at
    from monitored_rows
    group by source_table
),
so_far as (
    select distinct source_table, synced_at,
        max(loaded_at) over (partition by source_table order by synced_at) as max_loaded_at
    from monitored_rows
)
select check_times.source_table, checked_at, max_loaded_at,
    if(checked_at <= max_loaded_at + error_age, if(checked_at <= max_loaded_at + warn_age, 'pass', 'warn'), 'error')
        as status
from check_times
join freshness_limits using (source_table)
asof join so_far on so_far.source_table = check_times.source_table and checked_at >= synced_at
