"""Lookup tables: seeded vocabularies, dimensions derived from data, and label-to-id lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.operators.ids import rank_ids


def seed_dimension(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType, id_name: str = "id"
) -> DataFrame:
    """A fixed vocabulary numbered 1..n in the listed order; ``schema`` describes the other columns."""
    full = StructType([StructField(id_name, IntegerType(), False), *schema.fields])
    data = [(i, *row) for i, row in enumerate(rows, start=1)]
    return spark.createDataFrame(data, full)


def frequency_dimension(df: DataFrame, column: str, name: str = "name", id_name: str = "id") -> DataFrame:
    """One row per non-NULL value, ids by descending row count (ties by name).

    Values equal ignoring case form one entry, named by its smallest spelling
    in code-point order, so a case-insensitive lookup can never match twice.
    Counting is a partial aggregate; numbering runs over the distinct values.
    """
    col = F.col(column)
    counted = (
        df.where(col.isNotNull())
        .groupBy(F.lower(col).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(col).alias(name))
    )
    ranked = rank_ids(counted, [F.col("_rows").desc(), F.col(name).asc(), F.col("_key").asc()], id_name)
    return ranked.select(id_name, name)


def distinct_dimension(df: DataFrame, column: str, name: str = "type", id_name: str = "id") -> DataFrame:
    """One row per distinct value, NULL included as a row of its own; ids by value, NULL first."""
    values = df.select(F.col(column).alias(name)).distinct()
    return rank_ids(values, [F.col(name).asc_nulls_first()], id_name)


def lookup_encode(
    df: DataFrame,
    column: str,
    dim: DataFrame,
    label: str,
    into: str,
    dim_id: str = "id",
    replace: bool = True,
    ignore_case: bool = True,
    broadcast: bool = False,
) -> DataFrame:
    """Replace ``column`` by the id of its label in ``dim`` (left join, every row kept).

    NULL and unknown labels give NULL. Labels in ``dim`` must be unique (ignoring
    case when ``ignore_case``), so no row is multiplied. ``broadcast`` is for
    fixed vocabularies of known size; otherwise Spark picks the join by the
    dimension's size in bytes.
    """
    norm = (lambda c: F.lower(c)) if ignore_case else (lambda c: c)
    side = dim.select(norm(F.col(label)).alias("_lookup_key"), F.col(dim_id).alias("_lookup_id"))
    if broadcast:
        side = F.broadcast(side)
    joined = df.join(side, norm(df[column]) == side["_lookup_key"], "left")
    if replace:
        cols = [F.col("_lookup_id").alias(into) if c == column else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns] + [F.col("_lookup_id").alias(into)]
    return joined.select(*cols)
