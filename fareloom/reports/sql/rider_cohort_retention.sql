with members as (
    select rider_id, date_trunc('month', signup_date)::date as cohort_month,
        count(*) over (partition by cohort_month) as cohort_size
    from stg_riders
)
select cohort_month, date_diff('month', cohort_month, requested_at::date)::int as months_since_signup, cohort_size,
    count(distinct rider_id) as active_riders, count(*) as completed_trips,
    sum(actual_fare)::decimal(28, 2) as total_spent,
    round(active_riders * 100000 // cohort_size * 0.001, 2)::decimal(18, 2) as retention_pct
from members
join stg_trips using (rider_id)
where status = 'completed' and requested_at >= cohort_month
group by cohort_month, months_since_signup, cohort_size
