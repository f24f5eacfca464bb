with int_trips_enriched as (from incremental_trips_enriched),
stg_payments as (from incremental_stg_payments),
payments_per_trip as ({payments_per_trip})
{int_trips_revenue}
