"""Where a job keeps the tables it writes.

Every intermediate or published table goes under the folder that the cluster
names in ``spark.checkpoint.dir``, so that it lives on shared storage and a lost
executor never takes written data with it. Each run takes a fresh sub-folder,
so concurrent or repeated runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "tablewright"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/{_PACKAGE_FOLDER}/{label}-{uuid.uuid4().hex[:16]}"


class Workspace:
    """A run folder in which tables are written once and read back.

    ``materialize`` cuts lineage: the returned DataFrame scans the written
    Parquet files, so later stages start from stored data instead of
    re-running the whole plan, and retries after an executor loss restart from
    the files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, label: str = "run"):
        self.spark = spark
        self.root = (root or new_run_dir(spark, label)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        target = self.path(name)
        df.write.mode("errorifexists").parquet(target, compression="zstd")
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
