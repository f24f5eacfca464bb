-- Each run with the last sync it sees, and the last that the run before it saw.
select *, lag(synced_through) over (order by run_number) as seen_before
from (
    values (1, date '2025-05-01', timestamp '2025-05-01'), (2, date '2025-06-01', timestamp '2025-06-01'),
        (3, date '2025-07-01', timestamp 'infinity')
) as runs(run_number, as_of, synced_through)
