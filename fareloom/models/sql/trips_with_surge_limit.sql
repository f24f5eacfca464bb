select *, (select p99_surge from int_surge_thresholds) as surge_limit from int_trips_enriched
