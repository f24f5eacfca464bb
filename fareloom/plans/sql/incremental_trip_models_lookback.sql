-- The incremental facts under a lookback, each with the city name known to the run that last wrote it.
with lookback as (select interval 72 hours as span),
taken_trips as ({taken_trips}),
taken_payments as ({taken_payments}),
incremental_stg_trips as ({incremental_stg_trips}),
incremental_stg_payments as ({incremental_stg_payments}),
trips_last_written as ({trips_last_written}),
trips_last_enriched as (
    select distinct on (trip_id) trip_id, city_name, country as city_country
    from incremental_stg_trips as trip
    join trips_last_written using (trip_id)
    join monthly_runs using (run_number)
    left join cleaned_cities as city on city.city_id = trip.city_id and synced_at <= synced_through
    order by place
),
incremental_trips_enriched as ({incremental_trips_enriched})
select facts.*, city_name from ({incremental_fct_trips}) as facts join trips_last_enriched using (trip_id)
