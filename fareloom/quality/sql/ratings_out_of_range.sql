select driver_id, valid_from, valid_to, rating from drivers_snapshot where rating < 0 or rating > 5
