"""Runnable jobs over a folder of raw exports: each takes ``(spark, source_dir)``.

Batch jobs also take the other inputs that :func:`~tablewright.plans.locations.open_run` knows.

Jobs whose purpose is to publish a table (staging, cleaning, building) write
it into a fresh run folder under the session's shared folder and return the
stored table. Reports and analyses build their inputs as lazy plans instead,
so Catalyst prunes every unused column and pushes filters down to the raw
Parquet scans.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import analytics as A
from tablewright.plans import audits, reports
from tablewright.plans import warehouse as W
from tablewright.plans.locations import open_run
from tablewright.plans.model import churn_scores, goal_outcome_scores
from tablewright.plans.pseudonyms import pseudonymize
from tablewright.plans.warehouse import Warehouse
from tablewright.session import new_run_dir
from tablewright.streaming import datapoints as streams


def _stored(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_run(spark, source_dir, store=True)


def _lazy(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_run(spark, source_dir, store=False)


# -- staging and cleaning ---------------------------------------------------

def stage_goal_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three goal feeds by position in one staging table, tagged by feed, text unchanged."""
    wh = _stored(spark, source_dir)
    return wh.workspace.materialize(wh.staged_goals, "staged_goals")


def stage_datapoint_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three datapoint feeds by position in one staging table, tagged by feed."""
    wh = _stored(spark, source_dir)
    return wh.workspace.materialize(wh.staged_datapoints, "staged_datapoints")


def clean_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned goal versions, written once as the goals staging table."""
    return _stored(spark, source_dir).clean_goals


def clean_datapoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned datapoints (UTC parent time, UTC log time, entry date), written as a staging table."""
    return _stored(spark, source_dir).clean_datapoints


def clean_pledges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned pledge changes (UTC times, dash markers to NULL, money), written as a staging table."""
    return _stored(spark, source_dir).clean_pledges


def clean_slope_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned slope segments (UTC times, two end markers, float value and rate), written as a staging table."""
    return _stored(spark, source_dir).clean_slope_history


def clean_fitbit_autodata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitbit integration rows under canonical names with UTC creation time, written as a staging table."""
    return _stored(spark, source_dir).clean_fitbit


def clean_strava_autodata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strava integration rows with snake-case activities, merged metric alias and activity group."""
    return _stored(spark, source_dir).clean_strava


# -- audits on staged text ---------------------------------------------------

def goal_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal keys (raw text) repeated across the three goal feeds: n-1 numbered surplus rows per key."""
    return audits.goal_duplicates(_lazy(spark, source_dir))


def datapoint_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus staged datapoint rows repeating goal, time, value, day and feed."""
    return audits.datapoint_duplicates(_lazy(spark, source_dir))


def pledge_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus staged pledge rows repeating goal, time, amount, event and feed."""
    return audits.pledge_duplicates(_lazy(spark, source_dir))


def fitbit_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus fitbit integration rows per raw goal key."""
    return audits.fitbit_duplicates(_lazy(spark, source_dir))


def strava_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus strava integration rows per raw goal key and activity type."""
    return audits.strava_duplicates(_lazy(spark, source_dir))


def slope_history_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus slope segment rows repeating goal, end, value, rate and feed."""
    return audits.slope_history_duplicates(_lazy(spark, source_dir))


def plan_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordered pair of one user's staged goal rows whose plans differ ignoring case."""
    return audits.plan_conflicts(_lazy(spark, source_dir))


def plan_conflict_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan-conflict pairs counted per user and plan pair, without listing them."""
    return audits.plan_conflict_counts(_lazy(spark, source_dir))


def audit_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the seven audit reports (each sorted) and return their row counts."""
    wh = _lazy(spark, source_dir)
    stored = {name: wh.workspace.materialize(df, f"audit/{name}") for name, df in audits.audit_reports(wh).items()}
    return audits.audit_summary(wh, stored)


def cleaned_goal_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal keys repeated after UTC conversion, with their raw texts and feeds."""
    return audits.cleaned_goal_key_duplicates(_lazy(spark, source_dir))


def raw_repeat_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct rows of each raw export."""
    return audits.raw_repeat_profile(_lazy(spark, source_dir))


def null_marker_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blanks, dashes and epoch markers in every raw text column."""
    return audits.null_marker_profile(_lazy(spark, source_dir))


def timestamp_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text shapes of every raw time and date column."""
    return audits.timestamp_format_profile(_lazy(spark, source_dir))


def activity_type_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw activity spelling with its snake-case type and group."""
    return audits.activity_type_mapping(_lazy(spark, source_dir))


def raw_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged values too wide for their column or not convertible to their clean type."""
    return audits.raw_type_violations(_lazy(spark, source_dir))


# -- normalized tables -------------------------------------------------------

def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users table: one whole goal row's card flag and plan id per user."""
    return _stored(spark, source_dir).users


def build_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The goals table, written with its four lookup tables."""
    wh = _stored(spark, source_dir)
    for name in ("completion_status", "goal_types", "data_sources"):
        wh.workspace.materialize(wh.vocab[name], name)
    return wh.goals


def build_autodata_integrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The integration lookup table, most used first."""
    return _stored(spark, source_dir).autodata_integrations


def build_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The activity lookup table, each type pointing to its group."""
    wh = _stored(spark, source_dir)
    wh.workspace.materialize(wh.vocab["activity_groups"], "activity_groups")
    return wh.activities


def build_datapoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The datapoint fact table with dense surrogate ids."""
    return _stored(spark, source_dir).datapoints


def build_pledges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pledge fact table with dense ids and event ids, written with the events table."""
    wh = _stored(spark, source_dir)
    wh.workspace.materialize(wh.vocab["events"], "events")
    return wh.pledges


def build_slope_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slope segment fact table with dense surrogate ids."""
    return _stored(spark, source_dir).slope_history


def build_strava_autodata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strava integration facts with dense ids, activity and metric ids."""
    wh = _stored(spark, source_dir)
    wh.workspace.materialize(wh.vocab["strava_metrics"], "strava_metrics")
    return wh.strava_autodata


def build_fitbit_autodata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitbit integration facts with dense ids and metric ids."""
    wh = _stored(spark, source_dir)
    wh.workspace.materialize(wh.vocab["fitbit_metrics"], "fitbit_metrics")
    return wh.fitbit_autodata


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole run to the seventeen tables, published together; one row per key check."""
    checks, _ = W.build_warehouse(spark, source_dir)
    return checks


# -- key checks --------------------------------------------------------------

def goal_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goal keys of the goals table that repeat or have a NULL part."""
    return W.goal_key_violations(_lazy(spark, source_dir).goal_rows)


def child_goal_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose goal key matches no goal version, per child table."""
    wh = _lazy(spark, source_dir)
    children = {
        "datapoints": wh.datapoint_rows,
        "pledges": wh.pledge_rows,
        "slope_history": wh.clean_slope_history,
        "strava_autodata": wh.clean_strava,
        "fitbit_autodata": wh.clean_fitbit,
    }
    return W.child_goal_orphans(wh, children)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values of the sixteen single-column foreign keys with no parent row."""
    wh = _lazy(spark, source_dir)
    tables = wh.normalized_rows()
    return W.single_column_key_violations(tables)


def label_vocabulary_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned labels that no vocabulary entry matches."""
    return A.label_vocabulary_violations(_lazy(spark, source_dir))


def suggest_label_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most similar vocabulary entry for each label that no lookup matches."""
    return A.suggest_label_aliases(_lazy(spark, source_dir))


def user_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose cleaned goal rows disagree on plan or card flag."""
    return A.user_attribute_conflicts(_lazy(spark, source_dir))


# -- analyses ----------------------------------------------------------------

def goal_success_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won, lost and ongoing goal versions and win rate per goal type."""
    return A.goal_success_rate_by_type(_lazy(spark, source_dir))


def win_rate_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won, lost and ongoing goal versions and win rate per recorded plan."""
    return A.win_rate_by_plan(_lazy(spark, source_dir))


def derailments_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost goal versions and affected users per month of their end."""
    return A.derailments_by_month(_lazy(spark, source_dir))


def derailment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated derailment charges per month and plan (pledge in force at the end)."""
    return A.derailment_revenue(_lazy(spark, source_dir))


def premium_plan_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per premium plan and free users, with the monthly fee."""
    return A.premium_plan_subscribers(_lazy(spark, source_dir))


def tracking_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of goal versions per integration or manual entry."""
    return A.tracking_method_share(_lazy(spark, source_dir))


def datapoint_entry_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datapoints per feed and UTC hour of day."""
    return A.datapoint_entry_hours(_lazy(spark, source_dir))


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users logging data per month."""
    return A.monthly_active_users(_lazy(spark, source_dir))


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users logging data per month, estimated with HyperLogLog++."""
    return A.approx_monthly_active_users(_lazy(spark, source_dir))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of values per feed."""
    return A.approx_value_quantiles(_lazy(spark, source_dir))


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-goal-month cohort still logging data in later months."""
    return A.monthly_cohort_retention(_lazy(spark, source_dir))


def pledge_amounts_by_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pledge changes, total and largest amount per event and month."""
    return A.pledge_amounts_by_event(_lazy(spark, source_dir))


def strava_activity_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and goals per activity group and metric."""
    return A.strava_activity_mix(_lazy(spark, source_dir))


def fitbit_metric_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and users per fitbit metric."""
    return A.fitbit_metric_mix(_lazy(spark, source_dir))


def backdated_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datapoints entered two or more days before the day they were logged."""
    return A.backdated_entries(_lazy(spark, source_dir))


def goal_children_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal key, its rows in each of the five child tables."""
    return A.goal_children_counts(_lazy(spark, source_dir))


def goal_datapoint_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal key: datapoints, total value, log span and entry days."""
    return A.goal_datapoint_stats(_lazy(spark, source_dir))


def daily_goal_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal key and entry day: rows, total and largest value."""
    return A.daily_goal_totals(_lazy(spark, source_dir).datapoint_rows)


def user_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: goals, versions, datapoints, active days and logging span."""
    return A.user_engagement(_lazy(spark, source_dir))


def first_entry_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds from each goal version's creation to its first datapoint."""
    return A.first_entry_delay(_lazy(spark, source_dir))


def goal_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal key: entry days, runs of consecutive days, the longest run and the latest run."""
    return A.goal_streaks(_lazy(spark, source_dir))


def slope_rate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal key: path segments, span of segment ends and range of rates."""
    return A.slope_rate_changes(_lazy(spark, source_dir))


def top_users_by_datapoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred users with the most datapoints, ranked."""
    return A.top_users_by_datapoints(_lazy(spark, source_dir))


def user_plan_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each plan first and last appears on a user's goal versions."""
    return A.user_plan_spans(_lazy(spark, source_dir))


def goal_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal: versions, rows, feeds, first and last creation time."""
    return A.goal_versions(_lazy(spark, source_dir))


def latest_goal_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each goal, as a whole goals-table row."""
    return A.latest_goal_versions(_lazy(spark, source_dir))


def user_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which active users stopped logging data, and an out-of-fold estimate of the chance for each."""
    return churn_scores(_lazy(spark, source_dir))


def goal_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold derailment probabilities for finished goal versions."""
    return goal_outcome_scores(_lazy(spark, source_dir))


# -- reports -------------------------------------------------------------------

def subscription_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers and fee revenue per month and premium plan."""
    return reports.subscription_revenue(_lazy(spark, source_dir))


def subscription_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who start, change or cancel a premium plan per month, and the change in revenue."""
    return reports.subscription_changes(_lazy(spark, source_dir))


def revenue_by_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users paid in the year, by the number of months in which they logged data."""
    return reports.revenue_by_engagement(_lazy(spark, source_dir))


def derailment_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated share of goals still on track by age and goal type, running goals taken into account."""
    return reports.derailment_survival(_lazy(spark, source_dir))


def goal_analysis_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table for dashboards: each goal version with labels and measures of all child tables."""
    wh = _lazy(spark, source_dir)
    return wh.workspace.materialize(reports.goal_analysis_table(wh), "goal_analysis")


def pledge_escalation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal version, how often and by how much its pledge rose before it first derailed."""
    return reports.pledge_escalation(_lazy(spark, source_dir))


def goal_entry_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per goal version, the longest pause between entry days."""
    return reports.goal_entry_gaps(_lazy(spark, source_dir).datapoint_rows)


def datapoint_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datapoints far above what their goal version usually logs."""
    return reports.datapoint_outliers(_lazy(spark, source_dir).datapoint_rows)


def retention_by_early_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users still logging months later, by active days in their first month."""
    return reports.retention_by_early_engagement(_lazy(spark, source_dir))


def retention_after_charge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of derailed users who log data again soon after, by amount charged."""
    return reports.retention_after_charge(_lazy(spark, source_dir))


def monthly_platform_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth, engagement, outcomes and revenue per month, written as a table."""
    wh = _lazy(spark, source_dir)
    return wh.workspace.materialize(reports.monthly_platform_report(wh), "monthly_platform_report")


def pseudonymize_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a copy of the warehouse in which pseudonyms replace user and goal names.

    The secret key is read from the environment variable ``PSEUDONYM_KEY``. Without it, the copy gets a
    random key of its own, and its pseudonyms match those of no other copy.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    _, tables = W.build_warehouse(spark, source_dir)
    report, _ = pseudonymize(spark, new_run_dir(spark, "pseudonymized"), tables, key)
    return report


# -- streams -----------------------------------------------------------------

def stream_clean_datapoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the datapoint feeds as a stream, appending to a staging table."""
    return streams.stream_clean_datapoints(spark, source_dir)


def stream_datapoint_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop re-sent datapoints from the feed stream, keeping each distinct row once."""
    return streams.stream_datapoint_dedup(spark, source_dir)


def stream_daily_goal_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily totals per goal key while datapoints stream in."""
    return streams.stream_daily_goal_totals(spark, source_dir)
