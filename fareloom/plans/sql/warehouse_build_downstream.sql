from warehouse_full_build where model in ('stg_payments', 'int_trips_flagged', 'int_trips_revenue', 'fct_trips')
