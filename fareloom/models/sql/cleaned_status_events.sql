-- Every version of a status report; the lowest `place` wins.
select *, row_number() over (partition by event_id order by event_timestamp desc, driver_id desc, status desc) as place
from (
    select * replace (lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as status)
    from driver_status_events_raw
    where event_id is not null
)
