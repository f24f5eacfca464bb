"""Fareloom: an analytics warehouse for a ride-hailing service, built from PySpark jobs."""

__version__ = "0.1.0"
