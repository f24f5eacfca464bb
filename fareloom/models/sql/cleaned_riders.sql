-- Every version of a rider; the lowest `place` wins.
with split_up as (
    select *, regexp_extract(
        regexp_replace(signup_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        '(?i)^(\d{4}-\d\d-\d\d)(?:[ T](\d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hh', 'mm']
    ) as part
    from riders_raw
    where rider_id is not null
),
shifted as (
    select *,
        coalesce(try_cast(part.hh as int) * 60 + try_cast(part.mm as int), 0) as shift,
        try_cast(part.day as date) + try_cast(coalesce(nullif(part.clock, ''), '00:00:00') as time)
            - to_minutes(if(part.sign = '-', -shift, shift)) as utc
    from split_up
)
select *, row_number() over (
    partition by rider_id order by created_at desc, signup_date desc, country desc, referral_code desc
) as place
from (
    select rider_id,
        if(shift <= 840 and part.clock < '24' and year(utc) between 1 and 9999, utc, null) as signup_date,
        lower(regexp_replace(country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as country,
        referral_code, created_at, synced_at
    from shifted
)
