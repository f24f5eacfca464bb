select date '2025-07-01' as as_of
