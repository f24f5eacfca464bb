with marks as (
    select *, (select max(created_at) from cleaned_riders where synced_at <= seen_before) as mark from monthly_runs
)
select run_number, cleaned_riders.* exclude (synced_at)
from marks
join cleaned_riders on synced_at <= synced_through and (mark is null or created_at > mark)
