"""Job-level behavior: publishing, strict checks, streams that restart, invariants of built tables."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans import queries
from tablewright.plans import warehouse as W
from tablewright.plans.incremental import append_with_ids, merge_into
from tablewright.plans.schemas import RAW_TABLES
from tablewright.session import Workspace, new_run_dir
from tablewright.sources.storage import open_set
from tablewright.streaming import datapoints as streams

from .conftest import data_dir

SMALL = "sf0.001"
from tablewright.plans.context import GoalRun
from tablewright.sources.storage import write_counted


def _rows(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_build_warehouse_publishes_all_tables_and_38_checks(spark):
    target = new_run_dir(spark, "test-warehouse")
    checks, tables = W.build_warehouse(spark, data_dir(SMALL), target=target)
    rows = checks.collect()
    assert len(rows) == 38
    assert sum(r.kind == "primary_key" for r in rows) == 17
    assert len(tables.names()) == 17
    by_key = {(r.table_name, r.check_name): r.violations for r in rows}
    assert by_key[("datapoints", "primary_key")] == 0
    assert by_key[("goals", "users")] == 0
    assert all(tables.rows(name) == tables.read(name).count() for name in tables.names())
    again, tables_again = W.build_warehouse(spark, data_dir("sf0.01"), target=target)  # a published folder stays as it is
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert tables_again == tables == open_set(spark, target)
    with pytest.raises(W.KeyViolationError):
        W.build_warehouse(spark, data_dir(SMALL), target=target, strict=True)


def test_strict_warehouse_publishes_nothing_on_violations(spark):
    target = new_run_dir(spark, "test-strict")
    with pytest.raises(W.KeyViolationError):
        W.build_warehouse(spark, data_dir(SMALL), target=target, strict=True)
    assert open_set(spark, target) is None


def test_fact_ids_are_dense(spark):
    facts = queries.build_datapoints(spark, data_dir(SMALL))
    ids = [r.id for r in facts.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    clean = queries.clean_datapoints(spark, data_dir(SMALL))
    assert _rows(facts, ["id"]) == _rows(clean, ["data_source"])


def test_users_take_one_whole_goal_row(spark):
    users = queries.build_users(spark, data_dir(SMALL))
    goals = queries.clean_goals(spark, data_dir(SMALL))
    plan_ids = {"beelite": 1, "planbee": 2, "infinibee": 3, "beeplus": 4, "beemium": 5}
    pairs = {
        (r.user_id, r.has_credit_card, plan_ids.get((r.premium_plan or "").lower()) if r.premium_plan is not None else None)
        for r in goals.collect()
    }
    got = users.collect()
    assert len(got) == len({r.user_id for r in goals.collect()})
    assert all((u.id, u.has_credit_card, u.premium_plan_id) in pairs for u in got)


def _split_feeds(spark, source: str, parts: int) -> str:
    """Copy the datapoint feeds into folders of several files each, as a stream would receive them."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in RAW_TABLES:
        if not table.endswith("_datapoints"):
            continue
        os.makedirs(f"{folder}/{table}.parquet")
        data = pq.read_table(f"{source}/{table}.parquet")
        step = -(-data.num_rows // parts)
        for i in range(parts):
            pq.write_table(data.slice(i * step, step), f"{folder}/{table}.parquet/part-{i:03d}.parquet")
    return folder


def _stage_files(folder: str, staged: str, upto: int) -> None:
    for table in os.listdir(folder):
        os.makedirs(f"{staged}/{table}", exist_ok=True)
        for name in sorted(os.listdir(f"{folder}/{table}"))[:upto]:
            target = f"{staged}/{table}/{name}"
            if not os.path.exists(target):
                shutil.copy(f"{folder}/{table}/{name}", target)


@pytest.mark.parametrize(
    "job,batch,drop",
    [
        (streams.stream_clean_datapoints, queries.clean_datapoints, ()),
        (streams.stream_daily_goal_totals, queries.daily_goal_totals, ()),
        (streams.stream_datapoint_dedup, None, ()),
    ],
)
def test_streams_survive_restart(spark, job, batch, drop):
    source = data_dir(SMALL)
    parts = _split_feeds(spark, source, 3)
    arriving = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = new_run_dir(spark, "test-stream")
    _stage_files(parts, arriving, 1)
    job(spark, arriving, target=target, max_files_per_trigger=1)
    _stage_files(parts, arriving, 3)
    final = job(spark, arriving, target=target, max_files_per_trigger=1)
    if batch is None:
        staged = queries.stage_datapoint_feeds(spark, source)
        assert _rows(final) == Counter(set(tuple(r) for r in staged.collect()))
    else:
        assert _rows(final) == _rows(batch(spark, source))


def test_merge_is_idempotent_and_keeps_unkeyed_rows(spark):
    root = new_run_dir(spark, "test-merge")
    schema = "k string, v int, payload string"
    base = spark.createDataFrame([("a", 1, "old"), (None, 1, "loose"), ("b", 5, "keep")], schema)
    delta = spark.createDataFrame([("a", 2, "new"), ("b", None, "older"), (None, 1, "loose")], schema)
    first = merge_into(spark, f"{root}/1", None, base, ["k"], "v", "base")
    once = merge_into(spark, f"{root}/2", first, delta, ["k"], "v", "d1")
    assert merge_into(spark, f"{root}/3", once, delta, ["k"], "v", "d1") == once
    assert merge_into(spark, f"{root}/2", first, base, ["k"], "v", "d2") == once  # this folder is taken
    assert _rows(once.read("table")) == Counter([("a", 2, "new"), ("b", 5, "keep"), (None, 1, "loose"), (None, 1, "loose")])
    assert _rows(first.read("table")) == _rows(base)  # the earlier set stays readable


def test_merge_rewrites_touched_buckets_only(spark):
    root = new_run_dir(spark, "test-buckets")
    base = spark.range(500).selectExpr("id as k", "1 as v")
    first = merge_into(spark, f"{root}/1", None, base, ["k"], "v", "base")
    second = merge_into(spark, f"{root}/2", first, spark.createDataFrame([(7, 2), (900, 2)], "k long, v int"), ["k"], "v", "delta")
    kept = {part.path for part in second.parts} & {part.path for part in first.parts}
    assert len(kept) >= len(first.parts) - 2 and len(first.parts) > 50
    assert _rows(second.read("table")) == Counter((k, 2 if k in (7, 900) else 1) for k in [*range(500), 900])
    assert second.rows("table") == 501


def test_merge_and_append_of_nothing(spark):
    root = new_run_dir(spark, "test-nothing")
    empty = spark.createDataFrame([], "k string, v int")
    assert merge_into(spark, f"{root}/1", None, empty, ["k"], "v", "base").read("table").count() == 0
    appended = append_with_ids(spark, f"{root}/2", None, empty, "base")
    assert (appended.rows("table"), appended.last_id("table")) == (0, 0)


def test_append_continues_ids_and_applies_once(spark):
    root = new_run_dir(spark, "test-append")
    base = spark.createDataFrame([("x",), ("x",), ("y",)], "v string")
    delta = spark.createDataFrame([("z",), ("x",)], "v string")
    first = append_with_ids(spark, f"{root}/1", None, base, "base")
    stored = {r.id: r.v for r in first.read("table").collect()}
    assert sorted(stored) == [1, 2, 3]
    second = append_with_ids(spark, f"{root}/2", first, delta, "delta")
    assert append_with_ids(spark, f"{root}/3", second, delta, "delta") == second
    got = second.read("table").collect()
    assert sorted(r.id for r in got) == [1, 2, 3, 4, 5]
    assert Counter(r.v for r in got if r.id > 3) == Counter(["z", "x"])
    assert {r.id: r.v for r in got if r.id <= 3} == stored


def test_goal_outcome_model_beats_chance(spark):
    scores = queries.goal_outcome_model(spark, data_dir("sf0.01"))
    rows = scores.select("lost", "p_lost").collect()
    assert all(0.0 <= r.p_lost <= 1.0 for r in rows)
    pos = [r.p_lost for r in rows if r.lost == 1]
    neg = [r.p_lost for r in rows if r.lost == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.6, auc


def test_approximate_jobs_within_stated_error(spark):
    folder = data_dir("sf0.01")
    exact = {r.month: r.active_users for r in queries.monthly_active_users(spark, folder).collect()}
    approx = {r.month: r.active_users_est for r in queries.approx_monthly_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    clean = queries.clean_datapoints(spark, folder).where(F.col("value").isNotNull())
    values: dict[str, list[float]] = {}
    for r in clean.select("data_source", "value").collect():
        values.setdefault(r.data_source, []).append(r.value)
    for r in queries.approx_value_quantiles(spark, folder).collect():
        feed = values[r.data_source]
        assert r.n == len(feed)
        n = len(feed)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # With tied values a rank anywhere in v's block of ties is v's rank.
            below = sum(x < v for x in feed) / n
            upto = sum(x <= v for x in feed) / n
            assert below - 0.01 <= q <= upto + 0.01


@pytest.mark.parametrize("job", ["clean_goals", "clean_pledges", "clean_slope_history", "monthly_active_users", "first_entry_delay", "derailment_revenue", "derailment_survival", "goal_analysis_table"])
def test_jobs_ignore_session_time_zone(spark, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(_rows(getattr(queries, job)(spark, data_dir(SMALL))))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_streamed_totals_are_put_together_by_era(spark):
    source = data_dir(SMALL)
    parts = _split_feeds(spark, source, 4)
    arriving = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target = new_run_dir(spark, "test-eras")
    _stage_files(parts, arriving, 2)
    streams.stream_daily_goal_totals(spark, arriving, target=target, max_files_per_trigger=1, era=2)
    _stage_files(parts, arriving, 4)
    final = streams.stream_daily_goal_totals(spark, arriving, target=target, max_files_per_trigger=1, era=2)
    assert spark.read.parquet(f"{target}/totals").select("_era").distinct().count() > 1
    want = _rows(queries.daily_goal_totals(spark, source))
    assert _rows(final) == want
    # A micro-batch that is repeated after a stop writes its changes twice.
    changes = spark.read.parquet(f"{target}/changes")
    last = changes.where(F.col("_epoch") == changes.agg(F.max("_epoch")).first()[0])
    Workspace(spark, label="test-repeat").materialize(last, "last").write.partitionBy("_era").mode("append").parquet(f"{target}/changes")
    assert _rows(streams.read_latest_totals(spark, target)) == want


def test_command_line_runs_a_job_and_the_warehouse(spark, tmp_path, capsys):
    from tablewright.__main__ import main

    assert main(["list"]) == 0
    assert "monthly_active_users" in capsys.readouterr().out
    out = tmp_path / "mau"
    assert main(["run", "monthly_active_users", data_dir(SMALL), "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    target = new_run_dir(spark, "test-cli-warehouse")
    assert main(["warehouse", data_dir(SMALL), target, "--strict"]) == 2
    assert open_set(spark, target) is None


def test_lookups_keep_rows_and_decode_to_known_labels(spark):
    from tablewright.plans.vocabularies import DATA_SOURCES, GOAL_TYPES

    folder = data_dir(SMALL)
    clean = queries.clean_goals(spark, folder)
    goals = queries.build_goals(spark, folder)
    integrations = queries.build_autodata_integrations(spark, folder)
    assert goals.count() == clean.count()
    names = {r.id: r.name.lower() for r in integrations.collect()}
    known_types = {t.lower() for t in GOAL_TYPES}
    carried = Counter(
        (r.user_id, r.goal_id, r.created_at, r.updated_at, r.data_source, r.completion_status + 1) for r in clean.collect()
    )
    decoded_rows = Counter(
        (r.user_id, r.goal_id, r.created_at, r.updated_at, DATA_SOURCES[r.data_source_id - 1], r.status_id)
        for r in goals.collect()
    )
    assert carried == decoded_rows
    decoded = Counter(GOAL_TYPES[r.goal_type_id - 1] for r in goals.collect() if r.goal_type_id is not None)
    expected = Counter(r.goal_type.lower() for r in clean.collect() if r.goal_type is not None and r.goal_type.lower() in known_types)
    assert decoded == expected
    decoded_sources = Counter(names[r.autodata_id] for r in goals.collect() if r.autodata_id is not None)
    expected_sources = Counter(r.autodata_source.lower() for r in clean.collect() if r.autodata_source is not None)
    assert decoded_sources == expected_sources


def test_appended_rows_are_stored_compactly(spark, tmp_path):
    write_counted(spark.range(10), f"{tmp_path}/rows")
    assert all(".zstd." in file.name for file in (tmp_path / "rows").glob("*.parquet"))


def test_stored_rows_of_a_goal_lie_side_by_side(spark, tmp_path):
    run = GoalRun(spark, "", workspace=Workspace(spark, root=str(tmp_path)))
    rows = spark.createDataFrame([(i % 3, i) for i in range(30)], "goal int, n int").coalesce(1)
    stored = [row.goal for row in run.table("rows", lambda: rows, together=["goal"]).collect()]
    assert stored == sorted(stored)
