select model, layer, row_count, control_total::decimal(28, 2) as control_total
from (
    select 'stg_trips', 'staging', count(*), sum(actual_fare) from stg_trips
    union all select 'stg_payments', 'staging', count(*), sum(amount::decimal(28, 2)) from stg_payments
    union all select 'stg_riders', 'staging', count(*), null from stg_riders
    union all select 'stg_drivers', 'staging', count(*), null from stg_drivers
    union all select 'stg_cities', 'staging', count(*), null from stg_cities
    union all select 'stg_driver_status_events', 'staging', count(*), null from stg_driver_status_events
    union all select 'int_trips_enriched', 'intermediate', count(*), sum(base_fare) from int_trips_enriched
    union all select 'int_surge_thresholds', 'intermediate', count(*), null from int_surge_thresholds
    union all select 'int_trips_flagged', 'intermediate', count(*), sum(fraud_signal_score)::bigint
    from int_trips_flagged
    union all select 'int_trips_revenue', 'intermediate', count(*), sum(net_revenue) from int_trips_revenue
    union all select 'int_driver_trip_summary', 'intermediate', count(*), sum(total_revenue)
    from int_driver_trip_summary
    union all select 'int_driver_activity', 'intermediate', count(*), sum(total_online_hours) from int_driver_activity
    union all select 'int_rider_lifetime_value', 'intermediate', count(*), sum(total_spent)
    from int_rider_lifetime_value
    union all select 'fct_trips', 'marts', count(*), sum(net_revenue) from fct_trips
    union all select 'dim_drivers', 'marts', count(*), sum(total_revenue) from dim_drivers
    union all select 'dim_riders', 'marts', count(*), sum(total_spent) from dim_riders
    union all select 'dim_cities', 'marts', count(*), null from dim_cities
) as totals(model, layer, row_count, control_total)
