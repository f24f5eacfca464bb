select *, updated_at as valid_from, lead(updated_at) over (partition by driver_id order by updated_at) as valid_to
from (
    select distinct on (driver_id, updated_at) * exclude (synced_at, place)
    from cleaned_drivers
    where updated_at is not null
    order by place
)
