"""Projections, filters and schema changes as transformations that return a new table.

These replace in-place ``UPDATE`` / ``ALTER TABLE`` steps: each is a single
``select`` or ``where``, so a chain of them collapses into one projection and
runs in the same whole-stage-codegen span as the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_columns(df: DataFrame, mapping: Mapping[str, str | None], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select source columns under canonical names; a ``None`` source becomes a typed NULL."""
    types = types or {}
    cols = []
    for target, source in mapping.items():
        if source is None:
            cols.append(F.lit(None).cast(types.get(target, "string")).alias(target))
        else:
            cols.append(F.col(source).alias(target))
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true; NULL counts as not true."""
    return df.where(predicate)


def update_columns(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on every row, all assignments reading the old values."""
    _require(df, assignments)
    return df.withColumns(dict(assignments))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on rows matching ``predicate`` only."""
    _require(df, assignments)
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def retype_columns(df: DataFrame, types: Mapping[str, str | DataType], on_error: str = "null") -> DataFrame:
    """Convert columns to new types; bad values give NULL, or raise with ``on_error='raise'``."""
    _require(df, types)
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    conv = (lambda c, t: F.col(c).try_cast(t)) if on_error == "null" else (lambda c, t: F.col(c).cast(t))
    return df.withColumns({c: conv(c, t) for c, t in types.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping position and values."""
    _require(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def change_column(
    df: DataFrame, old: str, new: str, dtype: str | DataType | None = None, after: str | None = None
) -> DataFrame:
    """Rename and retype one column, optionally moving it right after ``after``."""
    _require(df, [old])
    moved = F.col(old) if dtype is None else F.col(old).cast(dtype)
    names = [c for c in df.columns if c != old]
    if after is None:
        order = [new if c == old else c for c in df.columns]
    else:
        idx = names.index(after) + 1
        order = names[:idx] + [new] + names[idx:]
    exprs = {c: F.col(c) for c in names}
    exprs[new] = moved.alias(new)
    return df.select(*[exprs[c] for c in order])


def add_column(df: DataFrame, name: str, value: Column | None = None, dtype: str = "string", first: bool = False) -> DataFrame:
    """Add a column, last or first; NULL of ``dtype`` when no value is given."""
    value = F.lit(None).cast(dtype) if value is None else value
    if first:
        return df.select(value.alias(name), *df.columns)
    return df.select(*df.columns, value.alias(name))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; unknown names raise instead of being ignored."""
    _require(df, columns)
    return df.drop(*columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of frames with the same columns, matched by name."""
    if not frames:
        raise ValueError("no frames")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _require(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
