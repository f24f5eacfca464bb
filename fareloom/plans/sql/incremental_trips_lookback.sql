with marks as (
    select *, (select max(updated_at) from cleaned_trips where synced_at <= seen_before) as mark from monthly_runs
)
select distinct on (trip_id) cleaned_trips.* exclude (synced_at, place)
from marks
join cleaned_trips on synced_at <= synced_through and (mark is null or updated_at > mark - interval 72 hours)
order by run_number desc, place
