-- Each table gives one row with a column per check, named `column:check`.
select table_name, split_part(name, ':', 1) as column_name, split_part(name, ':', 2) as check_name,
    failures, if(failures = 0, 'pass', 'fail') as status
from (
    unpivot (
        select 'drivers_snapshot' as table_name,
            count(*) - count(columns('^(driver_id)$')) as '\1:not_null',
            (select count(*) from (
                select 1 from drivers_snapshot group by driver_id
                having count(*) - count(valid_to) > 1 or count(distinct [valid_from]) < count(*)
            )) as "driver_id:unique",
            count(*) filter (driver_status not in ('active', 'suspended', 'inactive', 'pending'))
                as "driver_status:accepted_values",
            count(*) filter (rating < 0 or rating > 5) as "rating:accepted_range"
        from drivers_snapshot
    ) on columns(* exclude (table_name)) into name name value failures
)
