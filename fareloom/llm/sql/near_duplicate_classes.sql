with recursive texts as (
    select doc_id, regexp_extract_all({ascii_lower_text}, '[^\x20\x09-\x0D]+') as words from documents
),
shingles as (
    select distinct doc_id, unnest([words[i:i + 3] for i in generate_series(1, greatest(len(words) - 3, 1))]) as shingle
    from texts
    where len(words) > 0
),
sized as (select *, count(*) over (partition by doc_id) as size from shingles),
links as (
    select a.doc_id, b.doc_id as other
    from sized as a join sized as b using (shingle)
    group by a.doc_id, b.doc_id, a.size, b.size
    having 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union select reached.doc_id, links.other from reached join links on links.doc_id = reached.other
)
select doc_id, (select count(*) from shingles where shingles.doc_id = reached.doc_id) as n_shingles,
    min(other) as component_id
from reached
group by doc_id
