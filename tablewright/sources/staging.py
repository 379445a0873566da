"""Loading feeds into a declared staging schema, by position, with a feed tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stage_table(df: DataFrame, schema: StructType) -> DataFrame:
    """Put a feed's columns, in order, under the staging names and types.

    Alignment is by position, never by name, so vendor feeds that call the
    same columns differently line up. Numeric columns are converted with
    ``try_cast``; text is passed through unchanged.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"feed has {len(df.columns)} columns, staging schema has {len(schema.fields)}")
    cols = []
    for source, field in zip(df.columns, schema.fields):
        col = F.col(source)
        if df.schema[source].dataType != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def union_sources(feeds: Sequence[tuple[str, DataFrame]], tag_col: str = "data_source") -> DataFrame:
    """``UNION ALL`` of named feeds by position, each row tagged with its feed name.

    Duplicates are kept. The tag is a literal, so a later filter on it removes
    whole branches of the union at planning time.
    """
    if not feeds:
        raise ValueError("no feeds")
    tagged = [df.withColumn(tag_col, F.lit(name)) for name, df in feeds]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.union(df)
    return out
