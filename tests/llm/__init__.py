"""Tests for the text preprocessing operators used to prepare LLM training data."""
