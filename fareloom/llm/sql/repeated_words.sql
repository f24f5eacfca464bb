with texts as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
placed as (
    select doc_id, generate_subscripts(words, 1) as place, unnest(words) as word,
        unnest([array_to_string(words[i:i + 19], ' ') for i in generate_series(1, len(words) - 19)]) as phrase
    from texts
),
judged as (
    select *, phrase is not null and row_number() over (partition by phrase order by doc_id, place) > 1 as repeats
    from placed
),
covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 19 preceding) as removed from judged
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
