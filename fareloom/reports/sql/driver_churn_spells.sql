with dated as (
    select driver_id, requested_at::date as day from stg_trips where driver_id is not null and requested_at is not null
),
gaps as (
    select driver_id, own.day as last_trip_date, min(other.day) filter (other.day > own.day) as returned_on,
        count(*) filter (other.day <= own.day) as trips_before, count(*) filter (other.day > own.day) as trips_after
    from (select distinct * from dated) as own
    join dated as other using (driver_id)
    group by all
)
select driver_id, last_trip_date, last_trip_date + 31 as churned_on, returned_on,
    coalesce(returned_on, (from reporting_date)) - last_trip_date as days_away, trips_before, trips_after
from gaps
where days_away > 30
