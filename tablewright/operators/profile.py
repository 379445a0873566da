"""Column profiles computed in one pass per table, then reshaped to one row per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.shapes import text_shape
from tablewright.operators.ids import bucket_sizes

#: Copies of one row that a task can well take beside its other rows.
MANY_COPIES = 100_000


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def marker_profile(df: DataFrame, table_name: str, markers: Mapping[str, str]) -> DataFrame:
    """Per string column: rows, NULLs, and how many values equal each marker exactly.

    ``markers`` maps an output column name to the marker text (``blanks`` -> ``''``).
    All counts of all columns come from a single aggregate over the table.
    """
    cols = string_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_c{i}_nulls"))
        for j, value in enumerate(markers.values()):
            aggs.append(F.count_if(F.col(c) == F.lit(value)).alias(f"_c{i}_m{j}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}_nulls").alias("nulls"),
            *[F.col(f"_c{i}_m{j}").alias(name) for j, name in enumerate(markers)],
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "rows", "e.nulls", *[f"e.{name}" for name in markers]
    )


def repeat_profile(df: DataFrame, table_name: str, buckets: int = 4096) -> DataFrame:
    """Row count and distinct-row count (every column compared, NULL equal to NULL).

    Most rows occur once, so they are dealt by content and compared where equal ones meet; counting
    them in each scan first would hold nearly the whole scan in memory. Only the rows of buckets that many
    copies have made large are counted before they travel.
    """
    cols = df.columns
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    sizes = bucket_sizes(keyed)
    usual = 4 * sum(sizes.values()) / buckets + MANY_COPIES
    copied = [(bucket,) for bucket, size in sizes.items() if size > usual]
    if copied:
        chosen = F.broadcast(df.sparkSession.createDataFrame(copied, "_bucket long"))
        grouped = keyed.join(chosen, "_bucket", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        keyed = keyed.join(chosen, "_bucket", "left_anti")
    first = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1))) == 1
    found = keyed.select(F.lit(1).cast("long").alias("_copies"), first.alias("_first"))
    if copied:
        found = found.unionByName(grouped.select("_copies", F.lit(True).alias("_first")))
    return found.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count_if("_first").alias("distinct_rows"),
    )


def shape_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, text shape) for the given text columns; absent shapes have no row."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), text_shape(c).alias("shape")) for c in columns])
    return (
        df.select(F.explode(entries).alias("e"))
        .groupBy("e.column_name", "e.shape")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "shape", "n")
    )
