"""Normalization of the cleaned staging tables into lookup and fact tables.

Labels are replaced by lookup ids with left joins against small, broadcast
dimensions; facts get dense surrogate ids; the users table keeps one whole goal
row per user. Every function here is ``DataFrame(s) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.standardize import classify_values, shift_codes
from tablewright.operators.dimensions import distinct_dimension, frequency_dimension, lookup_encode
from tablewright.operators.duplicates import keep_first
from tablewright.operators.ids import assign_ids
from tablewright.operators.reshape import drop_columns, rename_columns, retype_columns, update_columns
from tablewright.plans import vocabularies as voc
from tablewright.plans.schemas import GOAL_KEY

GOAL_COLUMNS = [
    "user_id",
    "goal_id",
    "created_at",
    "status_id",
    "end_date",
    "is_archived",
    "goal_type_id",
    "slope",
    "target_date",
    "respite_days",
    "has_no_excuses",
    "autodata_id",
    "updated_at",
    "data_source_id",
]


def _feed_rank() -> F.Column:
    """Feeds in union order (main, strava, fitbit) as 0, 1, 2, for picking a user's row."""
    rank = None
    for i, feed in enumerate(("main", "strava", "fitbit")):
        cond = F.col("data_source") == F.lit(feed)
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return rank.otherwise(F.lit(3))


def build_users(clean_goals: DataFrame, premium_plans: DataFrame) -> DataFrame:
    """One row per user: card flag and plan id taken together from one goal row of the user.

    The row kept is the first by feed (main, strava, fitbit), then creation
    time and goal name, so the choice is repeatable.
    """
    rows = clean_goals.select(
        "user_id", "has_credit_card", "premium_plan", _feed_rank().alias("_feed"), "created_at", "goal_id"
    )
    first = keep_first(rows, ["user_id"], [F.col("_feed"), F.col("created_at"), F.col("goal_id")])
    encoded = lookup_encode(first, "premium_plan", premium_plans, "type", "premium_plan_id", broadcast=True)
    return encoded.select(
        F.col("user_id").alias("id"), "has_credit_card", F.col("premium_plan_id").cast("int").alias("premium_plan_id")
    )


def build_autodata_integrations(clean_goals: DataFrame) -> DataFrame:
    """Integration names of the goals, most used first; names equal ignoring case are one."""
    return frequency_dimension(clean_goals, "autodata_source", name="name")


def build_goals(clean_goals: DataFrame, vocab: dict[str, DataFrame], integrations: DataFrame | None = None) -> DataFrame:
    """Goal versions with status, type, integration and feed as lookup ids; user attributes dropped.

    Without ``integrations`` the result has no ``autodata_id``.
    """
    df = drop_columns(clean_goals, ["has_credit_card", "premium_plan"])
    df = update_columns(df, {"completion_status": shift_codes("completion_status", 1)})
    df = rename_columns(df, {"completion_status": "status_id"})
    df = lookup_encode(df, "goal_type", vocab["goal_types"], "name", "goal_type_id", broadcast=True)
    if integrations is not None:
        df = lookup_encode(df, "autodata_source", integrations, "name", "autodata_id")
    df = lookup_encode(df, "data_source", vocab["data_sources"], "name", "data_source_id", broadcast=True)
    return df.select(*[c for c in GOAL_COLUMNS if integrations is not None or c != "autodata_id"])


def build_activities(clean_strava: DataFrame, activity_groups: DataFrame) -> DataFrame:
    """Distinct activity types (NULL included once), each pointing to its activity group."""
    types = distinct_dimension(clean_strava, "activity_type", name="type")
    grouped = types.withColumn("group_id", classify_values("type", voc.ACTIVITY_TAXONOMY))
    encoded = lookup_encode(grouped, "group_id", activity_groups, "name", "group_id", broadcast=True, ignore_case=False)
    return encoded.select("id", "type", F.col("group_id").cast("int").alias("group_id"))


def build_datapoints(clean_datapoints: DataFrame) -> DataFrame:
    """The datapoint fact table: dense id, no feed tag, repeats kept."""
    return assign_ids(drop_columns(clean_datapoints, ["data_source"]), together=GOAL_KEY)


def encode_pledges(clean_pledges: DataFrame, events: DataFrame) -> DataFrame:
    """Pledge rows with the event code as a lookup id, before surrogate ids."""
    df = lookup_encode(clean_pledges.drop("data_source"), "event", events, "type", "event_id", broadcast=True)
    return retype_columns(df, {"event_id": "int"})


def build_pledges(clean_pledges: DataFrame, events: DataFrame) -> DataFrame:
    """The pledge fact table: dense id and the event code as a lookup id."""
    return assign_ids(encode_pledges(clean_pledges, events), together=GOAL_KEY)


def build_slope_history(clean_slope_history: DataFrame) -> DataFrame:
    """The slope segment fact table: dense id, no feed tag."""
    return assign_ids(drop_columns(clean_slope_history, ["data_source"]), together=GOAL_KEY)


def encode_strava_autodata(clean_strava: DataFrame, activities: DataFrame, strava_metrics: DataFrame) -> DataFrame:
    """Strava integration rows with activity and metric as lookup ids, before surrogate ids."""
    df = clean_strava.drop("activity_group")
    df = lookup_encode(df, "activity_type", activities, "type", "activity_id", ignore_case=False)
    df = lookup_encode(df, "metrics", strava_metrics, "type", "metric_id", broadcast=True)
    return df.select(
        "user_id", "goal_id", "created_at",
        F.col("activity_id").cast("int").alias("activity_id"), F.col("metric_id").cast("int").alias("metric_id"),
    )


def build_strava_autodata(clean_strava: DataFrame, activities: DataFrame, strava_metrics: DataFrame) -> DataFrame:
    """Strava integration rows with dense ids, activity and metric as lookup ids."""
    return assign_ids(encode_strava_autodata(clean_strava, activities, strava_metrics), together=GOAL_KEY)


def encode_fitbit_autodata(clean_fitbit: DataFrame, fitbit_metrics: DataFrame) -> DataFrame:
    """Fitbit integration rows with the metric as a lookup id, before surrogate ids."""
    df = lookup_encode(clean_fitbit, "metrics", fitbit_metrics, "type", "metric_id", broadcast=True)
    return retype_columns(df, {"metric_id": "int"})


def build_fitbit_autodata(clean_fitbit: DataFrame, fitbit_metrics: DataFrame) -> DataFrame:
    """Fitbit integration rows with dense ids and the metric as a lookup id."""
    return assign_ids(encode_fitbit_autodata(clean_fitbit, fitbit_metrics), together=GOAL_KEY)
