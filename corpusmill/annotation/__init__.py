"""Text annotation using language models, custom batch classifiers and human review."""
