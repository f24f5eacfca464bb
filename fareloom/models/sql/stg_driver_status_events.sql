select * exclude (synced_at, place) from cleaned_status_events where place = 1
