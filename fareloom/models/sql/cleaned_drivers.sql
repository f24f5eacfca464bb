-- Every version of a driver's profile; the lowest `place` wins.
select *, row_number() over (
    partition by driver_id
    order by updated_at desc, onboarding_date desc, driver_status desc, city_id desc, vehicle_id desc,
        rating desc, created_at desc
) as place
from (
    select * replace (
        lower(regexp_replace(driver_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as driver_status,
        rating::double as rating
    )
    from drivers_raw
    where driver_id is not null
)
