"""A copy of published tables in which pseudonyms replace the names of users and goals.

A pseudonym is a keyed hash (HMAC-SHA-256) of the name, so equal names keep
one pseudonym in all tables and in all copies made with the same key, and
nobody can test a guessed name without the key. The pseudonym of a goal also depends on
its user, because many users give their goals the same names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_all
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.warehouse import CHILD_FACTS
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set, write_counted

#: Bytes in a block of SHA-256. HMAC fills its key up to this length.
_BLOCK = 64


class Pseudonyms:
    """Pseudonyms under one secret key of 16 to 64 bytes.

    The key reaches the tasks as the result of a subquery. As a literal it would stand
    in every plan that Spark prints or logs.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        if not 16 <= len(key) <= _BLOCK:
            raise ValueError("the key must have 16 to 64 bytes")
        padded = key.ljust(_BLOCK, b"\0")
        pads = bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded)
        self._pads = spark.createDataFrame([pads], "inner_pad binary, outer_pad binary")

    def of(self, *parts: Column) -> Column:
        """HMAC of the parts, one after the other, as 64 hexadecimal digits; NULL if a part is NULL."""
        inner_pad, outer_pad = (self._pads.select(c).scalar() for c in self._pads.columns)
        message = F.concat(*[part.cast("binary") for part in parts])
        return F.sha2(F.concat(outer_pad, F.unhex(F.sha2(F.concat(inner_pad, message), 256))), 256)

    def user(self, name: str) -> Column:
        return self.of(F.lit("user:"), F.col(name))

    def goal(self, user: str, name: str) -> Column:
        """A goal's pseudonym. Users count by their pseudonym, whose length is fixed, so no two pairs read alike."""
        return self.of(F.lit("goal:"), F.coalesce(self.user(user), F.lit("")), F.lit("/"), F.col(name))

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """A table of the model with pseudonyms in its user and goal columns."""
        if name == "users":
            return df.withColumn("id", self.user("id"))
        new = {"user_id": self.user("user_id"), "goal_id": self.goal("user_id", "goal_id")}
        return df.withColumns(new) if "user_id" in df.columns else df


def pseudonymize(spark: SparkSession, folder: str, tables: TableSet, key: bytes) -> tuple[DataFrame, TableSet]:
    """Publish in ``folder`` a copy of all tables under pseudonyms; returns (report, copy).

    Rows, ids and all other values stay as they are, and NULL names stay NULL. The copy shares no file
    with the original, so its readers need no access to that. It becomes visible as a whole or not at all.
    """
    if open_set(spark, folder):
        raise ValueError(f"{folder} holds a published set already")
    names = Pseudonyms(spark, key)

    def copied(name: str) -> Part:
        path = new_files(folder, name)
        # Snappy can't shorten hexadecimal digits; Zstandard halves them.
        rows = write_counted(names.replace(tables.read(name), name), path, compression="zstd")
        return Part(name, tables.of(name)[-1].delivery, path, rows, last_id=tables.last_id(name))

    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(copied, tables.names()))
    copy = publish_set(spark, folder, parts)
    return identity_report(copy), copy


def identity_report(tables: TableSet) -> DataFrame:
    """Per table with users: rows, distinct users, distinct goals of users, and rows whose goal key matches no goal.

    All tables are counted together, first per goal key, then per goal and per user. So long names
    travel once, and a goal or user with very many rows costs one row a task.
    """
    owned = ["users", "goals", *CHILD_FACTS]
    nothing = {"goal_id": F.lit(None).cast("string"), "created_at": F.lit(None).cast("timestamp_ntz")}
    keys = {name: tables.read(name) for name in owned}
    keys["users"] = keys["users"].select(F.col("id").alias("user_id")).withColumns(nothing)
    rows = union_all([df.select(F.lit(name).alias("table_name"), *GOAL_KEY) for name, df in keys.items()])
    per_key = rows.groupBy(*GOAL_KEY).agg(*[F.count_if(F.col("table_name") == name).alias(name) for name in owned])
    complete = F.col("user_id").isNotNull() & F.col("goal_id").isNotNull() & F.col("created_at").isNotNull()
    orphaned = {f"{name}_orphans": F.when(complete & (F.col("goals") == 0), F.col(name)).otherwise(0) for name in CHILD_FACTS}
    sums = [F.sum(name).alias(name) for name in [*owned, *orphaned]]
    per_goal = per_key.withColumns(orphaned).groupBy("user_id", "goal_id").agg(*sums)
    per_user = per_goal.groupBy("user_id").agg(*sums, *[F.count_if(F.col(name) > 0).alias(f"{name}_goals") for name in owned[1:]])
    known = F.col("user_id").isNotNull()
    total = per_user.agg(*sums, *[F.sum(f"{name}_goals").alias(f"{name}_goals") for name in owned[1:]], *[F.count_if(known & (F.col(name) > 0)).alias(f"{name}_users") for name in owned])

    def count(column: str) -> Column:
        # A table without rows is reported too.
        return F.coalesce(F.col(column), F.lit(0)).cast("long") if column in total.columns else F.lit(0).cast("long")

    lines = [F.struct(F.lit(name).alias("table_name"), count(name).alias("rows"), count(f"{name}_users").alias("users"), count(f"{name}_goals").alias("goals"), count(f"{name}_orphans").alias("orphans")) for name in owned]
    return total.select(F.inline(F.array(*lines)))
