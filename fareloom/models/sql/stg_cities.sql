select * exclude (synced_at, place) from cleaned_cities where place = 1
