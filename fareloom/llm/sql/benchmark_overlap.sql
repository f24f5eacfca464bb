with items as (
    select item_id, regexp_extract_all({ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words from benchmark
),
texts as (
    select doc_id, regexp_extract_all({ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words from documents
),
item_windows as (
    select item_id, least(len(words), 10) as width,
        unnest([words[i:i + 9] for i in generate_series(1, greatest(len(words) - 9, 1))]) as phrase
    from items
    where len(words) > 0
),
text_windows as (
    select doc_id, generate_subscripts(phrases, 1) as first, unnest(phrases) as phrase
    from (
        select doc_id, [words[i:i + width - 1] for i in generate_series(1, len(words) - width + 1)] as phrases
        from texts, (select distinct width from item_windows)
    )
),
hits as (
    select doc_id, item_id::varchar as item, unnest(range(first, first + width)) as place
    from text_windows join item_windows using (phrase)
)
select doc_id, any_value(len(words)) as n_words, count(distinct place) as n_hit, count(distinct item) as n_items,
    sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256, n_hit > 0 as contaminated
from texts left join hits using (doc_id)
group by doc_id
