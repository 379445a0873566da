"""Deleting users from every table that holds rows of theirs.

A user's rows are found by user, in every table that has a user column, so children without a
parent go as well and no reference is left open. Only folders in which a
requested user occurs are written anew; all others are shared with the set before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import delete_matching
from tablewright.operators.reshape import union_all
from tablewright.session import Workspace
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set, write_counted

#: The column that names the user, where it isn't ``user_id``. Broken CSV lines begin with the user.
USER_COLUMNS = {"users": "id", "quarantine": "from_csv(line, 'u string').u"}


def _user(name: str, table: DataFrame) -> Column | None:
    """The user a row belongs to; None for tables without users."""
    return F.expr(USER_COLUMNS.get(name, "user_id")) if name in USER_COLUMNS or "user_id" in table.columns else None


def _place(path: str) -> str:
    """The part of a path that names its folder of files, whatever file system prefix stands before it."""
    return path.rpartition("/files/")[2]


def delete_users(spark: SparkSession, folder: str, tables: TableSet, users: DataFrame) -> tuple[DataFrame, TableSet]:
    """Publish in ``folder`` the tables without the rows of ``users``; returns (report, tables).

    ``users`` has one column of user ids and may be as long as the users table; ids compare
    exactly, and NULL stands for nobody. Remaining rows keep their ids and values. If none of the
    users occurs, nothing is written and the given set comes back, so a repeated deletion changes nothing. All
    tables change together, or none does.

    ``report`` has a row for each table with users: ``rows_before``, ``deleted`` rows and ``deleted_users``. The
    earlier set still holds the users: :func:`left_behind` lists the folders to remove.
    """
    published = open_set(spark, folder)
    if published:
        raise ValueError(f"{folder} holds a published set already")
    work = Workspace(spark, label="deletion")
    doomed = work.materialize(users.toDF("user_id").dropna().distinct(), "users")
    owned = [name for name in tables.names() if _user(name, tables.read(name)) is not None]
    place = F.regexp_extract(F.col("_metadata.file_path"), "/files/(.*)/[^/]*$", 1)
    # Counted per user before the join, so that a user with very many rows costs one row a task.
    counted = union_all([tables.read(name).select(F.lit(name).alias("table_name"), F.url_decode(place).alias("place"), _user(name, tables.read(name)).alias("user_id")) for name in owned])
    hits = work.materialize(counted.groupBy("table_name", "place", "user_id").count().join(doomed, "user_id", "left_semi"), "hits")
    hit = {(row.table_name, row.place) for row in hits.select("table_name", "place").distinct().collect()}  # folders, not rows

    def without_users(part: Part) -> Part:
        if (part.table_name, _place(part.path)) not in hit:
            return part
        rows = spark.read.parquet(part.path)
        kept = delete_matching(rows.withColumn("_user", _user(part.table_name, rows)), doomed.toDF("_user"), ["_user"]).select(*rows.columns)
        path = new_files(folder, part.table_name)
        return replace(part, path=path, rows=write_counted(kept, path))

    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(without_users, tables.parts))
    before = spark.createDataFrame([(name, tables.rows(name)) for name in owned], "table_name string, rows_before long")
    deleted = hits.groupBy("table_name").agg(F.sum("count").alias("deleted"), F.count_distinct("user_id").alias("deleted_users"))
    report = before.join(deleted, "table_name", "left").fillna(0, ["deleted", "deleted_users"])
    return report, publish_set(spark, folder, parts) if hit else tables


def left_behind(before: TableSet, after: TableSet) -> list[str]:
    """Folders of an earlier set that a later one has replaced."""
    return sorted({part.path for part in before.parts} - {part.path for part in after.parts})
