select distinct on (rider_id) * exclude (run_number, place) from taken_riders order by run_number desc, place
