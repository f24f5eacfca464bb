select *, 'source' as layer from checks_sources
union all select *, 'staging' from checks_staging
union all select *, 'intermediate' from checks_intermediate
union all select *, 'marts' from checks_marts
union all select *, 'snapshot' from checks_snapshot
