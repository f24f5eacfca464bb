select driver_id, total_trips, completed_trips, total_revenue, completion_rate_pct, total_online_hours, is_churned
from (select *, row_number() over (order by total_revenue desc nulls last, driver_id) as place from dim_drivers)
where place <= 10
order by place
