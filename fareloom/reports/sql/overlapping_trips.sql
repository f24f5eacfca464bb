with rides as (
    select trip_id, unnest(['driver', 'rider']) as party_type, unnest([driver_id, rider_id]) as party_id,
        pickup_at, dropoff_at
    from stg_trips
    where status = 'completed' and dropoff_at > pickup_at
)
select ride.*, count(*) as overlapping_rides
from rides as ride
join rides as other using (party_type, party_id)
where other.trip_id <> ride.trip_id and other.pickup_at < ride.dropoff_at and ride.pickup_at < other.dropoff_at
group by all
