select distinct on (event_id) * exclude (run_number, place) from taken_status_events order by run_number desc, place
