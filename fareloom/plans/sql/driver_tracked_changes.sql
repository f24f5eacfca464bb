with starts as (
    select *, (driver_status, vehicle_id, rating) is distinct from
        lag((driver_status, vehicle_id, rating)) over (partition by driver_id order by valid_from) as is_start
    from driver_history_backfill
),
numbered as (
    select *, count(*) filter (is_start) over (partition by driver_id order by valid_from) as period_number from starts
)
select driver_id, period_number, driver_status, vehicle_id, rating,
    min(updated_at) as valid_from, arg_max_null(valid_to, updated_at) as valid_to, count(*) as versions
from numbered
group by all
