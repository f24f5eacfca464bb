select table_name, layer, count(*) as checks_run, count(*) filter (status = 'fail') as checks_failed,
    sum(failures)::bigint as failures, min(status) as status
from check_results
group by table_name, layer
