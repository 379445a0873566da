"""Sets of tables that are published together.

A published set is a folder with an index, a small Parquet table that names the
folders of each table's files. The index is written once, after all files, so a
set is there as a whole or not at all, and it never changes. A later set can
share files with an earlier one: an append adds a folder to the list, and a merge
replaces only the folders of key buckets that it touches. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Part:
    """A folder with rows of one table: which delivery brought it, how many rows, the largest id, the key bucket."""

    table_name: str
    delivery: str
    path: str
    rows: int
    last_id: int = 0
    bucket: int | None = None


_INDEX = "table_name string, delivery string, path string, rows long, last_id long, bucket int"


@dataclass(frozen=True)
class TableSet:
    """Tables as one publication left them."""

    spark: SparkSession
    parts: tuple[Part, ...]

    def of(self, name: str) -> list[Part]:
        return [part for part in self.parts if part.table_name == name]

    def names(self) -> list[str]:
        return list(dict.fromkeys(part.table_name for part in self.parts))

    def deliveries(self) -> set[str]:
        return {part.delivery for part in self.parts}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[part.path for part in self.of(name)])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.names()}

    def rows(self, name: str) -> int:
        return sum(part.rows for part in self.of(name))

    def last_id(self, name: str) -> int:
        return max((part.last_id for part in self.of(name)), default=0)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where nothing is stored. Asks the path's file system, as a failed read logs an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    stored = place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(spark._jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS"))
    return spark.read.parquet(path) if stored else None


def open_set(spark: SparkSession, folder: str) -> TableSet | None:
    """The set published in a folder; None if there is none (yet)."""
    index = read_if_stored(spark, f"{folder}/index")
    if index is None:
        return None
    # One row for each folder of files, so the index is small however large the tables are.
    parts = tuple(Part(*row) for row in index.select(*[f.name for f in fields(Part)]).collect())
    return TableSet(spark, parts) if parts else None


def publish_set(spark: SparkSession, folder: str, parts: Iterable[Part]) -> TableSet:
    """Make tables visible together, in a folder that has no set yet."""
    parts = tuple(parts)
    index = spark.createDataFrame([astuple(part) for part in parts], _INDEX)
    index.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/index")
    return TableSet(spark, parts)


def new_files(folder: str, name: str) -> str:
    """A fresh path for files of one table, so that what an unfinished attempt left is never read."""
    return f"{folder}/files/{name}-{uuid.uuid4().hex[:16]}"


def write_counted(df: DataFrame, path: str, compression: str = "zstd") -> int:
    """Write a table and give its number of rows, which Spark reads from the files' footers.

    Observed metrics would save that look, but they leave the session unable to train models.
    """
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path).count()


def write_apart(df: DataFrame, path: str, column: str, values: int) -> None:
    """Write a table with a folder for each of the few ``values`` of a column.

    A task keeps a file open for each value. By default Spark would sort the rows of each task by
    the column instead, and a large file that one task reads would spill to disk.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, str(values))
    try:
        df.write.partitionBy(column).mode("errorifexists").parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)
