"""Operators that prepare text corpora for training language models: deduplication, extraction, filtering, mixing, tokenising."""
