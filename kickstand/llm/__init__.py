"""LLM training data preparation: filtering, deduplication, formatting, packing and sharding."""
