"""Session helpers: checkpoint folder and the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for cutting lineage, taken from ``spark.checkpoint.dir``.

    Iterative jobs checkpoint into this folder so a lost executor never forces a
    recomputation from the first round. On a cluster the folder must be visible
    to every executor (HDFS, object store, shared mount) and the session must
    name it. Only a local-mode session without one (a single machine, as in
    tests) gets a fresh temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        import tempfile

        folder = tempfile.mkdtemp(prefix="vellum-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for job-owned intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that stores tables, under the shared checkpoint folder."""
    import uuid

    return scratch_path(spark, f"runs/{job}/{uuid.uuid4().hex}")


def stored_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a table into a fresh folder of its own and return the stored copy."""
    out = f"{run_folder(spark, name)}/{name}"
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)
