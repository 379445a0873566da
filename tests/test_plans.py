"""Physical plans: no Python workers, no cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from tablewright.plans import queries

from .conftest import data_dir

FACT_JOBS = [
    "clean_datapoints",
    "datapoint_duplicates",
    "daily_goal_totals",
    "goal_datapoint_stats",
    "monthly_active_users",
    "goal_children_counts",
    "plan_conflicts",
    "user_engagement",
    "derailment_revenue",
    "build_datapoints",
    "goal_streaks",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_plan_stays_in_the_jvm_and_never_pairs_all_rows(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.datapoint_entry_hours(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    assert all("value" not in line.split("]")[0] and "user_id" not in line.split("]")[0] for line in scans)


def test_duplicate_report_aggregates_before_the_shuffle(spark):
    plan = _plan(queries.datapoint_duplicates(spark, data_dir("sf0.001")))
    assert "partial_count" in plan
    assert "Window" not in plan


def test_streaks_shuffle_twice_and_collapse_days_before_the_first(spark):
    """Distinct days are combined map-side, then one shuffle on the goal key serves the window and both aggregates."""
    plan = _plan(queries.goal_streaks(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan


GOAL_JOBS = [
    "goal_success_rate_by_type",
    "derailments_by_month",
    "goal_key_violations",
    "child_goal_orphans",
    "goal_children_counts",
    "user_engagement",
    "first_entry_delay",
]


def test_goal_analyses_start_no_job_before_they_are_read(spark):
    """They need no integration ids, so nothing has to be counted or numbered to plan them."""
    sc = spark.sparkContext
    sc.setJobGroup("planning", "plan only")
    try:
        for name in GOAL_JOBS:
            getattr(queries, name)(spark, data_dir("sf0.001"))
        assert list(sc.statusTracker().getJobIdsForGroup("planning")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(("name", "most"), [("child_goal_orphans", 10), ("foreign_key_violations", 26)])
def test_key_checks_read_each_export_few_times(spark, name, most):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") <= most
