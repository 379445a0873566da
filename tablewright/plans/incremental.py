"""Incremental loads: merging rows by key, appending facts with continuing ids.

Each takes a published set and a batch and publishes the next set in a folder of its own. The
new set shares the files that the batch leaves alone. A batch is named, and a
set that holds it already comes back as it is; a stop at any point leaves nothing
visible, and a rerun starts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.duplicates import keep_first
from tablewright.operators.ids import assign_ids
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set, write_counted

#: Folders that a merged table is dealt to by its key. A merge rewrites those that it touches, so
#: tables of many terabytes want more of them.
BUCKETS = 64


def _complete(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge_latest(rows: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """Per complete key, the whole row with the greatest ``version_col`` (NULL lowest).

    Rows with a NULL key part pass through unmerged. Ties are broken by all
    columns, so merging is repeatable and merging a row twice changes nothing.
    """
    keyed = rows.where(_complete(keys))
    loose = rows.where(~_complete(keys))
    latest = keep_first(keyed, keys, [F.col(version_col)], latest=True)
    return latest.unionByName(loose)


def merged_parts(
    known: list[Part], batch: DataFrame, keys: list[str], version_col: str, name: str, delivery: str, folder: str, buckets: int = BUCKETS
) -> list[Part]:
    """Parts of a table after a merge: buckets without a key of the batch keep their files.

    ``buckets`` is fixed when a table is first written; the same number is needed for every merge.
    """
    spark = batch.sparkSession
    bucketed = batch.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    touched = {row.bucket for row in bucketed.select("bucket").distinct().collect()}  # at most `buckets` numbers
    if not touched:
        return known or [Part(name, delivery, _empty(batch, folder, name), 0)]
    stored = [part.path for part in known if part.bucket in touched]
    if stored:
        old = spark.read.parquet(*stored)
        bucketed = old.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).unionByName(bucketed)
    merged = merge_latest(bucketed, ["bucket", *keys], version_col).select(*batch.columns, "bucket")
    path = new_files(folder, name)
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").mode("errorifexists").parquet(path)
    # Counted from file footers: no column is read.
    counts = spark.read.parquet(path).groupBy("bucket").count().collect()
    fresh = [Part(name, delivery, f"{path}/bucket={row.bucket}", row["count"], bucket=row.bucket) for row in counts]
    return [part for part in known if part.bucket not in touched] + fresh


def _empty(batch: DataFrame, folder: str, name: str) -> str:
    path = new_files(folder, name)
    batch.limit(0).write.mode("errorifexists").parquet(path)
    return path


def appended_parts(known: list[Part], batch: DataFrame, name: str, delivery: str, folder: str, id_col: str = "id", together: Sequence[str] | None = None) -> list[Part]:
    """Parts of a fact table after an append: ids continue from the largest, and stored rows aren't touched.

    New rows that agree in the columns ``together`` are stored side by side.
    """
    start = max((part.last_id for part in known), default=0)
    path = new_files(folder, name)
    rows = write_counted(assign_ids(batch, name=id_col, start=start, together=together), path)
    return [*known, Part(name, delivery, path, rows, last_id=start + rows)]


def _next_set(spark: SparkSession, folder: str, previous: TableSet | None, delivery: str, parts) -> TableSet:
    if previous is not None and delivery in previous.deliveries():
        return previous
    return open_set(spark, folder) or publish_set(spark, folder, parts(previous.of("table") if previous else []))


def merge_into(
    spark: SparkSession, folder: str, previous: TableSet | None, batch: DataFrame, keys: list[str], version_col: str, delivery: str, buckets: int = BUCKETS
) -> TableSet:
    """Publish, in ``folder``, the previous table with ``batch`` merged in: one row per key, the latest.

    Without a previous set the batch is the whole table. The table is named ``table``.
    """
    return _next_set(spark, folder, previous, delivery, lambda known: merged_parts(known, batch, keys, version_col, "table", delivery, folder, buckets))


def append_with_ids(
    spark: SparkSession, folder: str, previous: TableSet | None, batch: DataFrame, delivery: str, together: Sequence[str] | None = None
) -> TableSet:
    """Publish, in ``folder``, the previous fact table with ``batch`` added under new ids.

    Without a previous set the batch is the whole table. The table is named ``table``. Its new rows
    that agree in the columns ``together`` are stored side by side.
    """
    return _next_set(spark, folder, previous, delivery, lambda known: appended_parts(known, batch, "table", delivery, folder, together=together))
