-- Every version of a city; the lowest `place` wins.
select *, row_number() over (partition by city_id order by launch_date desc, city_name desc, country desc) as place
from (
    select * replace (
        lower(regexp_replace(city_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as city_name,
        lower(regexp_replace(country, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) as country,
        launch_date::timestamp as launch_date
    )
    from cities_raw
    where city_id is not null
)
