"""Data quality checks for every layer, failing-row reports, and source freshness monitoring."""
