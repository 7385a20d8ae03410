"""vellum: research-data catalog analytics on Spark.

Landed harvest tables (search items, native metadata documents, metrics and
event logs) are normalised into a relational catalog, checked, reported on and
kept current from batch or streaming changes. Every job is a DataFrame plan.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
