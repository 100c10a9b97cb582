"""LLM training data preparation: extraction, filtering, deduplication and tokenisation."""
