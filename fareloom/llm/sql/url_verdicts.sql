with rules(domain, prefix, verdict) as (
    values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
urls as (
    select page_id, {ascii_lower_text} as host, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path
    from (select *, regexp_extract(url, '://([^/?#]*)', 1) as text from pages)
)
select distinct on (page_id) page_id, host, path, domain || prefix as rule, coalesce(verdict, 'allow') as verdict
from urls
left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
order by length(rule) desc
