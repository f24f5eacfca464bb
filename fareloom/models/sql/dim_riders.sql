select * exclude (cancelled_trips) from int_rider_lifetime_value
