with found as (
    select distinct on (run_number, driver_id) run_number, cleaned_drivers.* exclude (synced_at, place)
    from monthly_runs
    join cleaned_drivers on synced_at <= synced_through
    order by place
),
captured as (
    select * from found
    window runs as (partition by driver_id order by run_number)
    qualify row_number() over runs = 1
        or (updated_at > lag(updated_at) over runs and first(updated_at) over runs is not null)
)
select * exclude (run_number), updated_at as valid_from,
    lead(updated_at) over (partition by driver_id order by run_number) as valid_to
from captured
