"""Readers and writers: landed raw tables, catalog snapshots and exports."""
