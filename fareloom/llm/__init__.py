"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenisation and packing."""
