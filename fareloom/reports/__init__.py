"""Reports built on the warehouse tables.

Reports read materialized tables from `warehouse_dir` and compute any others from `raw_dir`.
Amounts are summed without currency conversion.
"""
