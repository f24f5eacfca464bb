-- Each table gives one row with a column per check, named `column:check`.
select table_name, split_part(name, ':', 1) as column_name, split_part(name, ':', 2) as check_name,
    failures, if(failures = 0, 'pass', 'fail') as status
from (
    unpivot (
        select 'fct_trips' as table_name,
            count(*) - count(columns('^(.*_id|trip_(?:date|status)|is_revenue_realised|fraud_signal_score|risk_tier)$'))
                as '\1:not_null',
            (select count(*) from (select 1 from fct_trips group by trip_id having count(trip_id) > 1))
                as "trip_id:unique",
            count(*) filter (trip_status not in ('completed', 'cancelled', 'no_show'))
                as "trip_status:accepted_values",
            count(*) filter (risk_tier not in ('clean', 'low', 'medium', 'high')) as "risk_tier:accepted_values",
            count(*) filter (is_revenue_realised and sign(net_revenue) = -1) as "net_revenue:no_negative_revenue",
            count(*) filter (trip_status = 'completed' and trip_duration_minutes < 1)
                as "trip_duration_minutes:trip_duration_positive",
            count(*) filter (trip_status = 'completed' and payment_status <> 'success')
                as "payment_status:completed_trips_have_payment"
        from fct_trips
        union all by name
        select 'dim_cities' as table_name,
            count(*) - count(columns('^(city_id)$')) as '\1:not_null',
            (select count(*) from (select 1 from dim_cities group by city_id having count(city_id) > 1))
                as "city_id:unique"
        from dim_cities
        union all by name
        select 'dim_riders' as table_name,
            count(*) - count(columns('^(rider_id)$')) as '\1:not_null',
            (select count(*) from (select 1 from dim_riders group by rider_id having count(rider_id) > 1))
                as "rider_id:unique"
        from dim_riders
        union all by name
        select 'dim_drivers' as table_name,
            count(*) - count(columns('^(driver_id)$')) as '\1:not_null',
            (select count(*) from (select 1 from dim_drivers group by driver_id having count(driver_id) > 1))
                as "driver_id:unique"
        from dim_drivers
    ) on columns(* exclude (table_name)) into name name value failures
)
