-- The facts of the final staged rows, except that each trip is held to the surge limit of the run that last wrote it.
with surges as (
    select distinct on (run.run_number, trip_id) run.run_number, surge_multiplier as surge
    from monthly_runs as run
    join taken_trips as taken on taken.run_number <= run.run_number
    order by taken.run_number desc, place
),
limits as (
    select run_number, list(surge order by surge)[(99 * count(surge) + 99) // 100] as run_limit from surges group by all
),
stg_payments as (from incremental_stg_payments),
payments_per_trip as ({payments_per_trip}),
int_trips_enriched as (from incremental_trips_enriched),
int_trips_revenue as ({int_trips_revenue}),
trips_with_surge_limit as (
    select int_trips_enriched.*, run_limit as surge_limit
    from int_trips_enriched join trips_last_written using (trip_id) join limits using (run_number)
),
int_trips_flagged as ({int_trips_flagged})
{fct_trips}
