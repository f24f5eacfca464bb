with newest as (
    select source_table, warn_age, error_age, max(loaded_at) as max_loaded_at,
        timestamp '2025-07-01 02:30' as checked_at
    from freshness_limits
    left join monitored_rows using (source_table)
    group by source_table, warn_age, error_age
)
select source_table, max_loaded_at, date_sub('second', max_loaded_at, checked_at) as age_seconds,
    if(checked_at <= max_loaded_at + error_age, if(checked_at <= max_loaded_at + warn_age, 'pass', 'warn'), 'error')
        as status
from newest
