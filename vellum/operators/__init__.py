"""Reusable relational operators: ordered dedupe, gap-free ids, name similarity, sampling."""
