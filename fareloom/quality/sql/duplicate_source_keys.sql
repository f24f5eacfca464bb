select 'drivers_raw' as table_name, driver_id as record_id, count(*) as n_records, count(distinct sent) as n_versions
from (select * exclude (synced_at) from drivers_raw) as sent
group by driver_id
having count(driver_id) > 1
union all
select 'driver_status_events_raw', event_id, count(*), count(distinct sent)
from (select * exclude (synced_at) from driver_status_events_raw) as sent
group by event_id
having count(event_id) > 1
