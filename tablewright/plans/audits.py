"""Audits of the staged exports: duplicate reports, plan conflicts and raw profiles.

The duplicate reports and the plan-conflict report read staged text before
any cleaning, exactly as exported. They report; they never delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.standardize import classify_values, offset_text_to_utc, snake_case
from tablewright.operators.duplicates import duplicate_rows, goal_report_order, sort_report
from tablewright.operators.integrity import type_violations
from tablewright.operators.joins import attribute_conflict_counts, attribute_conflicts
from tablewright.operators.profile import marker_profile, repeat_profile, shape_profile
from tablewright.operators.reshape import union_all
from tablewright.plans import cleaning
from tablewright.plans import schemas as sch
from tablewright.plans import vocabularies as voc
from tablewright.plans.context import GoalRun

GK = list(sch.GOAL_KEY)


def _report(df: DataFrame, keys: list[str], show: list[str]) -> DataFrame:
    return sort_report(duplicate_rows(df, keys, show), goal_report_order(show, "created_at"))


def goal_duplicates(run: GoalRun) -> DataFrame:
    """Goal keys (raw text) held by more than one staged row across the three feeds."""
    return _report(run.staged_goals, GK, GK)


def datapoint_duplicates(run: GoalRun) -> DataFrame:
    keys = [*GK, "logged_at", "value", "entry_date", "data_source"]
    return _report(run.staged_datapoints, keys, keys[:-1])


def pledge_duplicates(run: GoalRun) -> DataFrame:
    keys = [*GK, "logged_at", "new_amount", "event", "data_source"]
    return _report(run.staged_pledges, keys, keys[:-1])


def fitbit_duplicates(run: GoalRun) -> DataFrame:
    return _report(run.staged_fitbit, GK, GK)


def strava_duplicates(run: GoalRun) -> DataFrame:
    keys = [*GK, "activity_type"]
    return _report(run.staged_strava, keys, keys)


def slope_history_duplicates(run: GoalRun) -> DataFrame:
    keys = [*GK, "end_date", "value", "rate", "data_source"]
    return _report(run.staged_slope_history, keys, keys)


def plan_conflicts(run: GoalRun) -> DataFrame:
    """Every ordered pair of one user's staged goal rows whose plans differ ignoring case."""
    return attribute_conflicts(run.staged_goals, "user_id", "premium_plan")


def plan_conflict_counts(run: GoalRun) -> DataFrame:
    """The plan-conflict pairs counted per user and plan pair, never materialized."""
    return attribute_conflict_counts(run.staged_goals, "user_id", "premium_plan")


AUDIT_REPORTS = {
    "goal_duplicates": goal_duplicates,
    "datapoint_duplicates": datapoint_duplicates,
    "pledge_duplicates": pledge_duplicates,
    "fitbit_duplicates": fitbit_duplicates,
    "strava_duplicates": strava_duplicates,
    "slope_history_duplicates": slope_history_duplicates,
    "plan_conflicts": plan_conflicts,
}


def audit_reports(run: GoalRun) -> dict[str, DataFrame]:
    """The seven full reports, each sorted as it defines."""
    return {name: build(run) for name, build in AUDIT_REPORTS.items()}


def audit_summary(run: GoalRun, reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per report with its row count.

    Counts come from the reports' group counts rather than from generating
    their rows: a duplicate group of n rows contributes n-1, a pair of plan
    values n_a * n_b.
    """
    if reports is not None:
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows") for name, df in reports.items()]
    else:
        parts = []
        specs = {
            "goal_duplicates": (run.staged_goals, GK),
            "datapoint_duplicates": (run.staged_datapoints, [*GK, "logged_at", "value", "entry_date", "data_source"]),
            "pledge_duplicates": (run.staged_pledges, [*GK, "logged_at", "new_amount", "event", "data_source"]),
            "fitbit_duplicates": (run.staged_fitbit, GK),
            "strava_duplicates": (run.staged_strava, [*GK, "activity_type"]),
            "slope_history_duplicates": (run.staged_slope_history, [*GK, "end_date", "value", "rate", "data_source"]),
        }
        for name, (df, keys) in specs.items():
            surplus = df.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("_s"))
            parts.append(
                surplus.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("rows")).select(
                    F.lit(name).alias("report"), "rows"
                )
            )
        pairs = plan_conflict_counts(run)
        parts.append(
            pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("rows")).select(
                F.lit("plan_conflicts").alias("report"), "rows"
            )
        )
    return union_all(parts)


def cleaned_goal_key_duplicates(run: GoalRun) -> DataFrame:
    """Goal keys repeated after UTC conversion, with how many raw texts and feeds they came from."""
    paired = run.staged_goals.select(
        "user_id", "goal_id", F.col("created_at").alias("raw_created_at"), "data_source",
        offset_text_to_utc("created_at").alias("created_at"),
    )
    return (
        paired.where(F.col("created_at").isNotNull())
        .groupBy(*GK)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("raw_created_at").alias("raw_texts"),
            F.count_distinct("data_source").alias("feeds"),
        )
        .where(F.col("n") >= 2)
    )


def raw_repeat_profile(run: GoalRun) -> DataFrame:
    """Rows and distinct rows of each of the ten raw exports."""
    parts = [repeat_profile(run.raw[name], name) for name in sch.RAW_TABLES]
    return union_all(parts)


def null_marker_profile(run: GoalRun) -> DataFrame:
    """NULLs, blanks, dashes and epoch markers in every raw text column."""
    markers = {"blanks": "", "dashes": voc.DASH, "epoch_markers": voc.EPOCH_MARKER}
    parts = [marker_profile(run.raw[name], name, markers) for name in sch.RAW_TABLES]
    return union_all(parts)


def _time_columns(name: str) -> list[str]:
    cols = [f.name for f in sch.RAW_SCHEMAS[name].fields]
    if name.endswith("_goals"):
        return [cols[i] for i in (4, 6, 10, 14)]
    if name.endswith("_datapoints"):
        return [cols[i] for i in (2, 3, 5)]
    if name == "main_pledges":
        return ["created_at", "logged_at"]
    if name == "main_slope_history":
        return ["created_at", "end_date"]
    return ["createdat"]


def timestamp_format_profile(run: GoalRun) -> DataFrame:
    """Text shapes found in every raw time and date column, under the table's own names."""
    parts = [shape_profile(run.raw[name], name, _time_columns(name)) for name in sch.RAW_TABLES]
    return union_all(parts)


def activity_type_mapping(run: GoalRun) -> DataFrame:
    """Each raw activity spelling with its snake-case type, group and row count."""
    raw = run.staged_strava
    counted = raw.groupBy(F.col("activity_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("n"))
    typed = snake_case("raw_type")
    return counted.select(
        "raw_type",
        typed.alias("activity_type"),
        classify_values(typed, voc.ACTIVITY_TAXONOMY).alias("activity_group"),
        "n",
    )


def raw_type_violations(run: GoalRun) -> DataFrame:
    """Staged values too wide for their column or not convertible to their clean type."""
    def child(df: DataFrame) -> dict[str, int]:
        return sch.child_widths([f.name for f in df.schema.fields if f.dataType.typeName() == "string"])

    specs = [
        ("goals", run.staged_goals, dict(sch.GOAL_WIDTHS), cleaning.goal_parsers()),
        ("datapoints", run.staged_datapoints, None, cleaning.datapoint_parsers()),
        ("pledges", run.staged_pledges, None, cleaning.pledge_parsers()),
        ("slope_history", run.staged_slope_history, None, cleaning.slope_parsers()),
        ("fitbit_autodata", run.staged_fitbit, None, cleaning.autodata_parsers()),
        ("strava_autodata", run.staged_strava, None, cleaning.autodata_parsers()),
    ]
    parts = []
    for entity, df, widths, parsers in specs:
        widths = widths if widths is not None else child(df)
        parts.append(type_violations(df, widths, parsers, entity))
    return union_all(parts)
