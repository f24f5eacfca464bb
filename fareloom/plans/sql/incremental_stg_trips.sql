select distinct on (trip_id) * exclude (run_number, place) from taken_trips order by run_number desc, place
