"""Preparing text for training language models: cleaning, deduplication,
scoring, mixing and formatting. Nothing else in the library needs it."""
