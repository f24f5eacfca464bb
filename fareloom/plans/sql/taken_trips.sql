-- The rows that each run takes. Its mark is the greatest cursor that the run before it saw.
with marks as (
    select *, (select max(updated_at) from cleaned_trips where synced_at <= seen_before) as mark from monthly_runs
)
select run_number, cleaned_trips.* exclude (synced_at)
from marks
join cleaned_trips on synced_at <= synced_through and (mark is null or updated_at > mark - (from lookback))
