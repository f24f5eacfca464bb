-- The city that each incrementally loaded trip was given by the run that last wrote it.
with last_written as (
    select distinct on (trip_id) trip_id, city_id, run_number from taken_trips order by run_number desc, place
),
known as (
    select distinct on (run_number, city_id) run_number, city_id, city_name, country
    from monthly_runs
    join cleaned_cities on synced_at <= synced_through
    order by place
)
select trip_id, city_name, country as city_country from last_written left join known using (run_number, city_id)
