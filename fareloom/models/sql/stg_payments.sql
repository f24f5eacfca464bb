select * exclude (synced_at, place) from cleaned_payments where place = 1
