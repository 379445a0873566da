"""Refreshing the published warehouse with a later delivery, under ids that last.

A full build numbers lookup entries and facts anew. A refresh never does: the
published dimensions are the map from natural keys to ids, new entries continue
from the largest id, and new facts are appended. Goal versions are merged by their
key. All tables of the next set become visible together.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ids import rank_ids
from tablewright.plans import normalize as N
from tablewright.plans.context import GoalRun
from tablewright.plans.incremental import BUCKETS, appended_parts, merged_parts
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.vocabularies import seed_vocabularies
from tablewright.plans.warehouse import checked
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set, write_counted

#: The cleaned tables of a delivery, by the attribute of a run that holds each.
CLEANED = ("clean_goals", "clean_datapoints", "clean_pledges", "clean_slope_history", "clean_fitbit", "clean_strava")
GROWING = ("users", "goals", "datapoints", "pledges", "slope_history", "strava_autodata", "fitbit_autodata", "autodata_integrations", "activities")


def cleaned_delivery(run: GoalRun) -> dict[str, DataFrame]:
    """The six cleaned tables of a run over one delivery's exports."""
    return {name: getattr(run, name) for name in CLEANED}


def new_entries(found: DataFrame, known: DataFrame, key: str, last_id: int, ignore_case: bool = False) -> DataFrame:
    """Entries of a dimension that the published one lacks, in their order, with ids after its largest.

    ``found`` and ``known`` have ``id`` and the natural key, in which NULL is a value of its own.
    """

    def norm(column: Column) -> Column:
        return F.lower(column) if ignore_case else column

    stored = known.select(norm(F.col(key)).alias("_known"))
    fresh = found.join(stored, norm(F.col(key)).eqNullSafe(F.col("_known")), "left_anti").withColumnRenamed("id", "_order")
    numbered = rank_ids(fresh, [F.col("_order")])
    return numbered.select((F.col("id") + last_id).cast("int").alias("id"), *[c for c in found.columns if c != "id"])


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    cleaned: Mapping[str, DataFrame],
    delivery: str,
    previous: TableSet | None = None,
    strict: bool = False,
    buckets: int = BUCKETS,
) -> tuple[DataFrame, TableSet]:
    """Publish in ``folder`` the previous tables brought up to date with a delivery; returns (key checks, tables).

    ``cleaned`` holds the tables named in :data:`CLEANED`. Without a previous set the
    delivery is the first one. Afterwards:

    - goals have one row per goal key, the latest updated; rows without a complete key are all kept;
    - facts have the new rows as well, repeats kept, with ids after the largest;
    - users, integrations and activities have their new entries; published rows stay as they are.

    A delivery that the set holds already changes nothing, nor does a folder that has a set.
    ``strict`` refuses to publish if a key check fails.
    """
    if previous is not None and delivery in previous.deliveries():
        return checked(previous.tables(), strict), previous
    published = open_set(spark, folder)
    if published:
        return checked(published.tables(), strict), published

    def known(name: str) -> list[Part]:
        return previous.of(name) if previous else []

    vocab = previous.tables() if previous else seed_vocabularies(spark)
    parts = {name: known(name) for name in (previous.names() if previous else [])}

    def add(name: str, rows: DataFrame) -> DataFrame:
        """Store new entries of a dimension beside the published ones, and read them all."""
        path = new_files(folder, name)
        count = write_counted(rows, path)
        last = (previous.last_id(name) if previous else 0) + count if "id" in rows.columns and name != "users" else 0
        parts[name] = [*known(name), Part(name, delivery, path, count, last_id=last)]
        return TableSet(spark, tuple(parts[name])).read(name)

    def fresh(name: str, found: DataFrame, key: str, ignore_case: bool = False) -> DataFrame:
        return new_entries(found, previous.read(name), key, previous.last_id(name), ignore_case) if previous else found

    if not previous:
        vocab = {name: add(name, rows) for name, rows in vocab.items()}
    goals, strava = cleaned["clean_goals"], cleaned["clean_strava"]
    integrations = add("autodata_integrations", fresh("autodata_integrations", N.build_autodata_integrations(goals), "name", ignore_case=True))
    activities = add("activities", fresh("activities", N.build_activities(strava, vocab["activity_groups"]), "type"))
    users = N.build_users(goals, vocab["premium_plans"])
    add("users", users.join(previous.read("users").select("id"), "id", "left_anti") if previous else users)

    facts = {
        "datapoints": cleaned["clean_datapoints"].drop("data_source"),
        "pledges": N.encode_pledges(cleaned["clean_pledges"], vocab["events"]),
        "slope_history": cleaned["clean_slope_history"].drop("data_source"),
        "strava_autodata": N.encode_strava_autodata(strava, activities, vocab["strava_metrics"]),
        "fitbit_autodata": N.encode_fitbit_autodata(cleaned["clean_fitbit"], vocab["fitbit_metrics"]),
    }

    def load(name: str) -> list[Part]:
        if name == "goals":
            rows = N.build_goals(goals, vocab, integrations)
            return merged_parts(known(name), rows, list(GOAL_KEY), "updated_at", name, delivery, folder, buckets)
        return appended_parts(known(name), facts[name], name, delivery, folder, together=GOAL_KEY)

    # Independent tables are loaded as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        names = ["goals", *facts]
        parts.update(zip(names, pool.map(load, names), strict=True))
    found = [part for own in parts.values() for part in own]
    checks = checked(TableSet(spark, tuple(found)).tables(), strict)
    return checks, publish_set(spark, folder, found)


def growth(before: TableSet, after: TableSet) -> DataFrame:
    """Rows of each growing table in two published sets."""
    rows = [(name, before.rows(name), after.rows(name)) for name in GROWING]
    return before.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")
