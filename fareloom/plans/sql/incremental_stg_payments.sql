select distinct on (payment_id) * exclude (run_number, place) from taken_payments order by run_number desc, place
