"""Landed harvest tables, read with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vellum.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Harvest:
    """The landed raw tables of one harvest folder, each read lazily once per object."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @cached_property
    def collection_items(self) -> DataFrame:
        return self.table("collection_items")

    @cached_property
    def dataset_items(self) -> DataFrame:
        return self.table("dataset_items")

    @cached_property
    def file_items(self) -> DataFrame:
        return self.table("file_items")

    @cached_property
    def native_docs(self) -> DataFrame:
        return self.table("native_docs")

    @cached_property
    def download_metrics(self) -> DataFrame:
        return self.table("download_metrics")

    @cached_property
    def download_events(self) -> DataFrame:
        return self.table("download_events")

    @cached_property
    def catalog_changes(self) -> DataFrame:
        return self.table("catalog_changes")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def login_attempts(self) -> DataFrame:
        return self.table("login_attempts")

    @cached_property
    def keyword_aliases(self) -> DataFrame:
        return self.table("keyword_aliases")
