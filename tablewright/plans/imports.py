"""Importing a delivery of CSV exports into the six staging tables.

Each feed is parsed once. Its sound lines become rows of a staging table, under that table's
column names by position; its broken lines go to a quarantine table with the file they
stand in. Rows, missing fields and broken lines are counted per feed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tablewright.operators.reshape import union_all
from tablewright.plans.schemas import DELIVERY_FEEDS
from tablewright.sources.raw import read_csv_lines
from tablewright.sources.staging import stage_table
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set, write_apart, write_counted

#: Names under which a run looks for staging tables.
RUN_NAMES = {"fitbit_autodata": "staged_fitbit", "strava_autodata": "staged_strava"}
_ORIGIN = [StructField("line", StringType()), StructField("file", StringType())]
_REPORT = "staging_table string, data_source string, rows long, nulls long, blanks long, quarantined long"


def _counts(spark: SparkSession, path: str, table: str, feeds: list) -> list[tuple]:
    """Per feed of a written staging table: sound rows, NULL and blank fields in them, and broken lines."""
    staging = feeds[0][3]
    nulls = reduce(add, [F.col(c).isNull().cast("int") for c in staging.names])
    blanks = reduce(add, [F.coalesce((F.col(f.name) == "").cast("int"), F.lit(0)) for f in staging.fields if f.dataType.typeName() == "string"])
    schema = StructType([*staging.fields, *_ORIGIN, StructField("data_source", StringType()), StructField("broken", BooleanType())])
    stored = spark.read.schema(schema).parquet(path)
    # A broken line may have filled the columns before its fault.
    sound = ~F.col("broken")
    counts = stored.groupBy("data_source").agg(F.count_if(sound), F.sum(F.when(sound, nulls)), F.sum(F.when(sound, blanks)), F.count_if("broken"))
    by_feed = {row[0]: [n or 0 for n in row[1:]] for row in counts.collect()}
    return [(table, feed, *by_feed.get(feed, [0] * 4)) for feed, *_ in feeds]


def import_csv_exports(spark: SparkSession, source: str, folder: str, delivery: str = "first") -> TableSet:
    """Load the CSV files ``{feed}_{entity}.csv`` of ``source`` and publish the staging tables in ``folder``.

    The set also has ``quarantine`` (staging_table, data_source, file, line) and ``report``, one row per
    staging table and feed: rows loaded, NULL and blank fields in them, and broken lines. Nothing
    is visible until all tables are written, and a folder with a set is left as it is.
    """
    published = open_set(spark, folder)
    if published:
        return published
    parts, broken, report = [], [], []
    for table, feeds in DELIVERY_FEEDS.items():
        frames = []
        for feed, name, columns, staging in feeds:
            lines, line = read_csv_lines(spark, f"{source}/{name}.csv", columns)
            lines = lines.select(*columns.names, line, F.col("_metadata.file_path").alias("_file"))
            staged = stage_table(lines, StructType([*staging.fields, *_ORIGIN]))
            frames.append(staged.withColumns({"data_source": F.lit(feed), "broken": F.col("line").isNotNull()}))
        path = new_files(folder, table)
        write_apart(union_all(frames), path, "broken", 2)
        found = _counts(spark, path, table, feeds)
        report += found
        rows, lost = sum(row[2] for row in found), sum(row[5] for row in found)
        if rows == 0:
            path = new_files(folder, table)
            union_all(frames).drop("broken").limit(0).write.parquet(f"{path}/broken=false")
        parts.append(Part(table, delivery, f"{path}/broken=false", rows))
        if lost:
            lines = spark.read.parquet(f"{path}/broken=true")
            broken.append(lines.select(F.lit(table).alias("staging_table"), "data_source", "file", "line"))
    nothing = spark.createDataFrame([], "staging_table string, data_source string, file string, line string")
    for name, rows in (("quarantine", union_all([nothing, *broken])), ("report", spark.createDataFrame(report, _REPORT).coalesce(1))):
        path = new_files(folder, name)
        parts.append(Part(name, delivery, path, write_counted(rows, path)))
    return publish_set(spark, folder, parts)


def staged_tables(imported: TableSet) -> dict[str, DataFrame]:
    """The imported staging tables as a :class:`~tablewright.plans.context.GoalRun` takes them (``staged=``)."""
    tables = {}
    for table, feeds in DELIVERY_FEEDS.items():
        tagged = [] if table in RUN_NAMES else ["data_source"]
        tables[RUN_NAMES.get(table, f"staged_{table}")] = imported.read(table).select(*feeds[0][3].names, *tagged)
    return tables
