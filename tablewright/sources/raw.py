"""Reading raw feeds with a declared schema, never an inferred one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


#: How exported CSV files are read. A quoted empty field (``""``) is blank text and an unquoted one is
#: NULL: Spark's default NULL marker, the empty string, would make both NULL, so the marker is
#: moved to a character that does not occur in exported text.
CSV_OPTIONS = {"header": "true", "nullValue": "\u0000", "escape": '"'}

_BROKEN = "_broken_line"


def read_csv_lines(spark: SparkSession, location: str, schema: StructType) -> tuple[DataFrame, str]:
    """Scan a CSV feed in which lines may be broken; returns the rows and the name of a column that holds such lines.

    A line is broken if it has too few or too many fields, or one that its type can't
    hold. Values may contain line breaks, so a file is read by one task: large feeds
    should come as many files.
    """
    reader = spark.read.schema(StructType([*schema.fields, StructField(_BROKEN, StringType())])).options(**CSV_OPTIONS)
    rows = reader.option("multiLine", "true").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BROKEN).csv(location)
    return rows, _BROKEN


def read_raw(
    spark: SparkSession, location: str, schema: StructType | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Scan one raw feed: a catalog table name (``fmt='table'``) or files in ``fmt``.

    File feeds are read with ``schema`` so types never depend on sampling, and
    the scan stays lazy: Catalyst pushes later filters and column pruning into
    it. CSV feeds have a header and quotes doubled inside quotes; see :data:`CSV_OPTIONS`.
    """
    if fmt == "table":
        return spark.table(location)
    if schema is None:
        raise ValueError("file feeds need a declared schema")
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(location)
