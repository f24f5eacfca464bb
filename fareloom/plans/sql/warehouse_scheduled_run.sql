(with this_run as (from monthly_runs where run_number = 1) from ({totals_after_run}))
union all (with this_run as (from monthly_runs where run_number = 2) from ({totals_after_run}))
union all (with this_run as (from monthly_runs where run_number = 3) from ({totals_after_run}))
