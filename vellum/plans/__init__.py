"""Catalog builders, reports, usage metrics, quality checks and upkeep jobs."""
