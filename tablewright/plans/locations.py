"""Where a job finds its input: Parquet or CSV exports, catalog tables, or stored staging tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.plans.context import GoalExports
from tablewright.plans.imports import staged_tables
from tablewright.plans.warehouse import STAGING, Warehouse
from tablewright.sources.storage import open_set


def open_run(spark: SparkSession, source: str, store: bool) -> Warehouse:
    """A run over ``source``, which is one of:

    - a folder of Parquet exports, ``{name}.parquet`` each;
    - ``csv:`` and a folder of CSV exports, ``{name}.csv`` each. Fields that don't fit their column become NULL;
      import the files first to find such lines;
    - ``table:`` and a database of the catalog that has a table for each export;
    - a folder of staging tables that an import or a warehouse build has published. A build stores
      them cleaned, so reports on raw text need another source.
    """
    kind, _, place = source.partition(":")
    if kind == "csv":
        return Warehouse(spark, place, store=store, exports=GoalExports(spark, place, "{folder}/{name}.csv", "csv"))
    if kind == "table":
        return Warehouse(spark, place, store=store, exports=GoalExports(spark, place, "{folder}.{name}", "table"))
    stored = open_set(spark, source)
    if stored is None:
        return Warehouse(spark, source, store=store)
    cleaned = set(STAGING) <= set(stored.names())
    staged = {name: stored.read(name) for name in STAGING} if cleaned else staged_tables(stored)
    return Warehouse(spark, source, store=store, staged=staged)
