select * exclude (synced_at, place) from cleaned_riders where place = 1
