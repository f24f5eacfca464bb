with marks as (
    select *, (select max(event_timestamp) from cleaned_status_events where synced_at <= seen_before) as mark
    from monthly_runs
)
select run_number, cleaned_status_events.* exclude (synced_at)
from marks
join cleaned_status_events on synced_at <= synced_through and (mark is null or event_timestamp > mark)
