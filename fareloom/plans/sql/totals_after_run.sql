-- The totals of a full build, taken over the tables as they stand after `this_run`.
with taken_trips as (from taken_trips where run_number <= (select run_number from this_run)),
taken_payments as (from taken_payments where run_number <= (select run_number from this_run)),
taken_riders as (from taken_riders where run_number <= (select run_number from this_run)),
taken_status_events as (from taken_status_events where run_number <= (select run_number from this_run)),
monthly_runs as (from monthly_runs where run_number <= (select run_number from this_run)),
reporting_date as (select as_of from this_run),
stg_trips as ({incremental_stg_trips}),
stg_payments as ({incremental_stg_payments}),
stg_riders as ({incremental_stg_riders}),
stg_driver_status_events as ({incremental_stg_driver_status_events}),
stg_drivers as (
    select distinct on (driver_id) * exclude (synced_at, place)
    from cleaned_drivers where synced_at <= (select synced_through from this_run) order by place
),
stg_cities as (
    select distinct on (city_id) * exclude (synced_at, place)
    from cleaned_cities where synced_at <= (select synced_through from this_run) order by place
),
payments_per_trip as ({payments_per_trip}),
driver_online_sessions as ({driver_online_sessions}),
int_trips_enriched as ({int_trips_enriched}),
int_surge_thresholds as ({int_surge_thresholds}),
trips_with_surge_limit as ({trips_with_surge_limit}),
int_trips_flagged as ({int_trips_flagged}),
int_trips_revenue as ({int_trips_revenue}),
int_driver_trip_summary as ({int_driver_trip_summary}),
int_driver_activity as ({int_driver_activity}),
int_rider_lifetime_value as ({int_rider_lifetime_value}),
fct_trips as ({fct_trips}),
dim_drivers as ({dim_drivers}),
dim_riders as ({dim_riders}),
dim_cities as ({dim_cities})
select (select run_number from this_run) as run_number, *
from (
    from ({warehouse_full_build})
    union all select 'drivers_snapshot', 'snapshot', count(*), null from ({drivers_snapshot})
)
