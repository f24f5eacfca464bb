select distinct on (trip_id)
    * exclude (run_number, place, vehicle_id) replace (if(run_number = 3, payment_method, null) as payment_method)
from taken_trips
order by run_number desc, place
