"""Text preparation for training language models: filtering, deduplication, scoring, tokenising, packing."""
