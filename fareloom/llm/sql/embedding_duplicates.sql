with recursive usable as (
    select vec_id, label, embedding::double[] as vector, sqrt(list_sum([x::double * x for x in embedding])) as norm
    from embeddings
    where list_count(embedding) = len(embedding) and list_bool_and([isfinite(x) for x in embedding]) and norm > 0
),
links as (
    select a.vec_id, b.vec_id as other
    from usable as a
    join usable as b on a.label = b.label and len(a.vector) = len(b.vector) and a.vec_id <> b.vec_id
    where list_sum([pair[1] * pair[2] for pair in list_zip(a.vector, b.vector)]) / (a.norm * b.norm) >= 0.93
),
reached(vec_id, other) as (
    select vec_id, vec_id from embeddings
    union select reached.vec_id, links.other from reached join links on links.vec_id = reached.other
)
select vec_id, (select count(*) from links where links.vec_id = reached.vec_id) as n_links,
    min(other) as component_id, vec_id = component_id as kept
from reached
group by vec_id
