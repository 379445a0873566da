"""Classify the text shape of time and date values, judging form only.

The shapes are tried in order and the first match wins, so a value gets
exactly one shape. ``D`` in the descriptions means one digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

# (shape name, anchored pattern) in matching order; null, blank and marker come first.
TEXT_SHAPES = (
    ("offset", rf"^{_TIME}[+-][0-9]{{2}}:[0-9]{{2}}\z"),
    ("offset_fraction", rf"^{_TIME}\.[0-9]+[+-][0-9]{{2}}:[0-9]{{2}}\z"),
    ("zulu", rf"^{_TIME}Z\z"),
    ("zulu_fraction", rf"^{_TIME}\.[0-9]+Z\z"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("compact_date", r"^[0-9]{8}\z"),
    ("epoch", r"^[0-9]+\z"),
    ("epoch_fraction", r"^[0-9]+\.[0-9]+\z"),
)


def text_shape(c: Column | str) -> Column:
    """Name of the first shape the value matches: null, blank, marker, ..., other."""
    col = F.col(c) if isinstance(c, str) else c
    expr = (
        F.when(col.isNull(), F.lit("null"))
        .when(col == F.lit(""), F.lit("blank"))
        .when(col == F.lit("-"), F.lit("marker"))
    )
    for name, pattern in TEXT_SHAPES:
        expr = expr.when(col.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))
