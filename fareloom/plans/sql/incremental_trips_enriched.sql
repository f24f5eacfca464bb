with stg_trips as (from incremental_stg_trips)
select trip.* replace (known.city_name as city_name, known.city_country as city_country)
from ({int_trips_enriched}) as trip
join trips_last_enriched as known using (trip_id)
