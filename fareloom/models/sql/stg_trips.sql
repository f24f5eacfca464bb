select * exclude (synced_at, place) from cleaned_trips where place = 1
