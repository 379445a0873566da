"""Datapoint feeds as Structured Streaming jobs: cleaning, de-duplication, daily totals.

Each job reads the three feeds with their declared schemas as one unioned
stream and keeps its progress in a checkpoint folder under its target, so a
restart after a stop resumes exactly where the last committed micro-batch
ended. Runs use ``availableNow`` triggers: everything that has arrived is
processed in bounded micro-batches, then the query stops; schedule the job
again (or use a processing-time trigger) to keep up with new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.duplicates import keep_first
from tablewright.plans import cleaning
from tablewright.plans.analytics import daily_goal_totals
from tablewright.plans.context import GoalExports
from tablewright.plans.schemas import DATAPOINT_FEEDS, GOAL_KEY, RAW_SCHEMAS, STAGED_DATAPOINTS
from tablewright.session import new_run_dir
from tablewright.sources.staging import stage_table, union_sources
from tablewright.sources.storage import read_if_stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: New files that one micro-batch takes from a feed, at most, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _feed_stream(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A stream over a feed location: a folder that receives files, or one exported file.

    A single local file is watched through its folder, filtered to its name,
    since file streams list folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = location[len("file:"):] if location.startswith("file:") else location
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def staged_datapoint_stream(
    spark: SparkSession, exports: GoalExports, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The three datapoint feeds as one stream, staged by position and tagged with the feed."""
    feeds = []
    for feed, table in DATAPOINT_FEEDS:
        stream = _feed_stream(spark, exports.location(table), RAW_SCHEMAS[table], max_files_per_trigger)
        feeds.append((feed, stage_table(stream, STAGED_DATAPOINTS)))
    return union_sources(feeds)


def _use_rocksdb(spark: SparkSession) -> None:
    # Large keyed state lives in RocksDB on local disk, checkpointed to the shared folder.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_datapoints(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Append cleaned datapoints to the staging table at ``target``; returns the table.

    Cleaning is row by row, so the stream keeps no state; the Parquet file
    sink's own log makes every micro-batch land exactly once.
    """
    target = target or new_run_dir(spark, "stream-clean")
    stream = cleaning.clean_datapoints(staged_datapoint_stream(spark, GoalExports(spark, source_dir), max_files_per_trigger))
    _run(stream.writeStream.format("parquet").option("path", f"{target}/table").outputMode("append"), f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/table")


def stream_datapoint_dedup(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    rocksdb: bool = True,
) -> DataFrame:
    """Keep each distinct staged datapoint row once, however late its copy arrives.

    Without a watermark the de-duplication state keeps every row key seen;
    with ``rocksdb`` that state lives in RocksDB instead of executor heap.
    """
    if rocksdb:
        _use_rocksdb(spark)
    target = target or new_run_dir(spark, "stream-dedup")
    staged = staged_datapoint_stream(spark, GoalExports(spark, source_dir), max_files_per_trigger)
    unique = staged.dropDuplicates(staged.columns)
    _run(unique.writeStream.format("parquet").option("path", f"{target}/table").outputMode("append"), f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/table")


TOTAL_KEYS = [*GOAL_KEY, "entry_date"]


#: Micro-batches whose changes are put together to one table of totals.
ERA = 50


def _latest_changes(changes: DataFrame) -> DataFrame:
    return keep_first(changes, TOTAL_KEYS, [F.col("_epoch")], latest=True)


def _changes_until(spark: SparkSession, target: str, era: int | None = None) -> DataFrame | None:
    """Totals of the latest era that has been put together, and all changes since, up to an era."""
    changes, totals = read_if_stored(spark, f"{target}/changes"), read_if_stored(spark, f"{target}/totals")
    if changes is None:
        return None
    until = F.lit(True) if era is None else F.col("_era") <= era
    if totals is None:
        return changes.where(until)
    done = totals.where(until).agg(F.max("_era")).first()[0]
    if done is None:
        return changes.where(until)
    return totals.where(F.col("_era") == done).unionByName(changes.where(until & (F.col("_era") > done)))


def read_latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals table: for each goal key and day, the row of the latest micro-batch that changed it."""
    changes = _changes_until(spark, target)
    if changes is None:
        schema = "user_id string, goal_id string, created_at timestamp_ntz, entry_date date, n bigint, total double, max_value float"
        return spark.createDataFrame([], schema)
    return _latest_changes(changes).drop("_epoch", "_era")


def stream_daily_goal_totals(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    rocksdb: bool = True,
    era: int = ERA,
) -> DataFrame:
    """Keep per goal key and entry day the count, total and largest value as datapoints stream in.

    The aggregation runs in update mode: each micro-batch emits the new
    values of the days it touched, however late or back-dated its rows. Those
    changes are appended under the batch's number, and the current totals are the latest
    change per key. A micro-batch that is repeated after a stop appends the same values again,
    which changes no total. After every ``era`` micro-batches the latest changes are written together, so
    reads stay proportional to the number of keys rather than to the number of batches.
    """
    if rocksdb:
        _use_rocksdb(spark)
    target = target or new_run_dir(spark, "stream-totals")
    cleaned = cleaning.clean_datapoints(staged_datapoint_stream(spark, GoalExports(spark, source_dir), max_files_per_trigger))
    totals = daily_goal_totals(cleaned)

    def write_changes(batch: DataFrame, epoch_id: int) -> None:
        numbered = batch.withColumns({"_epoch": F.lit(epoch_id).cast("long"), "_era": F.lit(epoch_id // era)})
        numbered.write.partitionBy("_era").mode("append").parquet(f"{target}/changes")
        if (epoch_id + 1) % era == 0:
            latest = _latest_changes(_changes_until(spark, target, epoch_id // era)).withColumn("_era", F.lit(epoch_id // era))
            latest.write.partitionBy("_era").mode("append").parquet(f"{target}/totals")

    _run(totals.writeStream.outputMode("update").foreachBatch(write_changes), f"{target}/_checkpoint")
    return read_latest_totals(spark, target)
