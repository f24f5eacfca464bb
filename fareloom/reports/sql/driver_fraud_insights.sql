with totals as (
    select driver_id, count(*) as total_trips, count(*) filter (fraud_signal_score > 0) as flagged_trips,
        count(*) filter (fraud_signal_score > 1) as risky_trips, max(fraud_signal_score) as max_score,
        round(flagged_trips * 100000 // total_trips * 0.001, 2)::decimal(18, 2) as flagged_pct
    from int_trips_flagged
    where driver_id is not null
    group by driver_id
),
favourites as (
    select distinct on (driver_id) driver_id, rider_id as top_rider_id, count(*) as top_rider_trips
    from int_trips_flagged
    where fraud_signal_score > 0 and rider_id is not null
    group by driver_id, rider_id
    order by top_rider_trips desc, rider_id
)
select * from totals left join favourites using (driver_id) where flagged_trips > 0
