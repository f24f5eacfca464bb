"""Scoring and clustering models, trained with Spark MLlib, for patterns that fixed rules cannot capture."""
