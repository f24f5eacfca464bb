with ranked as (
    select surge_multiplier as surge, count(*) over (order by surge_multiplier) as at_or_below, count(*) over () as n
    from stg_trips
    where surge_multiplier is not null
)
select min(surge) filter (100 * at_or_below >= 95 * n) as p95_surge,
    min(surge) filter (100 * at_or_below >= 99 * n) as p99_surge,
    avg(surge) as avg_surge, max(surge) as max_surge, count(surge) as total_trips_analysed
from ranked
