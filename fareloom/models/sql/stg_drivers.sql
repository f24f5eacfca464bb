select * exclude (synced_at, place) from cleaned_drivers where place = 1
