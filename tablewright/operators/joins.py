"""Attribute conflicts between rows of one key, and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ids import expand_counts


def attribute_conflict_counts(
    df: DataFrame, key: str, attribute: str, ignore_case: bool = True
) -> DataFrame:
    """Per key and ordered pair of differing attribute values, the number of row pairs.

    Rows are first counted per (key, value), a partial aggregate; the self-join
    then pairs distinct values of one key, never rows, so a key with millions
    of rows still joins only its handful of values. Two values conflict when
    both are non-NULL and differ (ignoring case when asked). A pair of values
    with n_a and n_b rows stands for n_a * n_b ordered row pairs.
    """
    counts = (
        df.where(F.col(attribute).isNotNull())
        .groupBy(key, attribute)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    a = counts.select(F.col(key), F.col(attribute).alias("value_a"), F.col("_n").alias("_na"))
    b = counts.select(F.col(key).alias("_key_b"), F.col(attribute).alias("value_b"), F.col("_n").alias("_nb"))
    norm = (lambda c: F.lower(c)) if ignore_case else (lambda c: c)
    pairs = a.join(b, (a[key] == b["_key_b"]) & (norm(a["value_a"]) != norm(b["value_b"])), "inner")
    return pairs.select(key, "value_a", "value_b", (F.col("_na") * F.col("_nb")).alias("pairs"))


def attribute_conflicts(df: DataFrame, key: str, attribute: str, ignore_case: bool = True) -> DataFrame:
    """Every ordered pair of rows of one key whose attribute values conflict, as a multiset.

    Built from :func:`attribute_conflict_counts` by expanding each count into
    rows in chunks that are spread over the cluster, so output volume, not a
    single key, sets the parallelism.
    """
    counts = attribute_conflict_counts(df, key, attribute, ignore_case)
    expanded = expand_counts(counts, "pairs", "_copy", spread_by=[key, "value_a", "value_b"])
    return expanded.select(key, "value_a", "value_b")


def delete_matching(df: DataFrame, doomed: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not among ``doomed``'s keys; a NULL key matches nothing."""
    return df.join(doomed.select(*on).where(F.col(on[0]).isNotNull()), list(on), "left_anti")
