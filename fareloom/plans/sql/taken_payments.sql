with marks as (
    select *, (select max(created_at) from cleaned_payments where synced_at <= seen_before) as mark from monthly_runs
)
select run_number, cleaned_payments.* exclude (synced_at)
from marks
join cleaned_payments on synced_at <= synced_through and (mark is null or created_at > mark - (from lookback))
