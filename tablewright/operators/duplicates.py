"""Duplicate reports, first-row de-duplication and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ids import CHUNK, expand_groups


def duplicate_rows(
    df: DataFrame, keys: Sequence[str], show: Sequence[str] | None = None, number: str = "row_num", chunk: int = CHUNK
) -> DataFrame:
    """Surplus rows per key: a group of n rows yields n-1 rows numbered 2..n.

    NULL keys group together. Groups are counted with a partial aggregate first,
    so even a key held by a third of all rows is only a count until the
    surplus rows are generated; a group of more than ``chunk`` of them is
    generated by many tasks. ``show`` picks which key
    columns the report carries (all by default). Nothing is deleted.
    """
    show = list(keys) if show is None else list(show)
    counts = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .withColumn("_surplus", F.col("_n") - 1)
    )
    out = expand_groups(counts, "_surplus", number, keys, first=2, chunk=chunk)
    return out.select(*show, F.col(number).cast("int").alias(number))


def sort_report(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Total sort with mixed directions; ascending puts NULL first, descending last."""
    return df.orderBy(*order)


def goal_report_order(key_cols: Sequence[str], descending: str, number: str = "row_num") -> list[Column]:
    """Order used by the audit reports: columns up to the descending one, row number, then the other columns."""
    at = list(key_cols).index(descending)
    return [
        *[F.col(c).asc_nulls_first() for c in key_cols[:at]],
        F.col(descending).desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in [number, *key_cols[at + 1 :]]],
    ]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], latest: bool = False
) -> DataFrame:
    """One whole, unmixed row per key: the smallest by ``order_by`` (the largest if ``latest``).

    ``order_by`` lists ascending sort expressions; NULL sorts lowest. Ties are
    broken by the remaining columns, so the survivor never depends on row
    order. The pick is a ``min``/``max`` over one struct per row, which Spark
    computes as a partial aggregate on each map task: a key held by a third of
    all rows is reduced to one candidate per task before anything is shuffled.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[e.alias(f"_o{i}") for i, e in enumerate(order_by)],
        F.struct(*others).alias("_row"),
    )
    pick = F.max(packed) if latest else F.min(packed)
    best = df.groupBy(*keys).agg(pick.alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in df.columns])
