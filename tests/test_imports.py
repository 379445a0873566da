"""Importing CSV exports: exact values, broken lines in quarantine, and jobs on the imported tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tablewright.plans.cleaning import clean_goals
from tablewright.plans.context import GoalRun
from tablewright.plans.imports import import_csv_exports, staged_tables
from tablewright.plans.schemas import DELIVERY_FEEDS
from tablewright.session import new_run_dir
from tablewright.sources.storage import write_apart

GOAL = ["ann", "TRUE", "", "run", "2019-01-02T03:04:05+01:00", None, None, "no", "hustler", "1.5", "x", "7", "0", None, "u"]


def csv_field(value: str | None) -> str:
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\n\r') else value


@pytest.fixture()
def delivery(tmp_path):
    """Two made-up goal rows and one made-up pledge with every kind of awkward text; other feeds are empty."""
    odd = [' "quoted", spaced ', "line\nbreak\\", " ", "\\", "é,ü", "-"]
    for feeds in DELIVERY_FEEDS.values():
        for feed, name, columns, _ in feeds:
            lines = [",".join(columns.names)]
            if name == "strava_goals":
                lines += [",".join(map(csv_field, GOAL)), ",".join(map(csv_field, GOAL[:-1])), ",".join(map(csv_field, [*GOAL[:9], "steep", *GOAL[10:]]))]
            if name == "fitbit_pledges":
                lines += [",".join(map(csv_field, odd)), ",".join(map(csv_field, [*odd, "more"]))]
            (tmp_path / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    return tmp_path, odd


def test_values_come_back_and_broken_lines_are_kept_aside(spark, delivery):
    folder, odd = delivery
    target = new_run_dir(spark, "test-import")
    imported = import_csv_exports(spark, str(folder), target)
    tables = staged_tables(imported)
    assert [tuple(r) for r in tables["staged_pledges"].collect()] == [(*odd, "fitbit")]
    (goal,) = tables["staged_goals"].collect()
    assert tuple(goal) == (*GOAL[:9], 1.5, "x", 7, "0", None, "u", "strava")
    report = {(r.staging_table, r.data_source): tuple(r)[2:] for r in imported.read("report").collect()}
    assert len(report) == 14
    assert report["goals", "strava"] == (1, 3, 1, 2) and report["pledges", "fitbit"] == (1, 0, 0, 1)
    assert report["slope_history", "main"] == (0, 0, 0, 0)
    broken = imported.read("quarantine").collect()
    assert Counter((r.staging_table, r.file.rpartition("/")[2]) for r in broken) == {("goals", "strava_goals.csv"): 2, ("pledges", "fitbit_pledges.csv"): 1}
    assert any("steep" in r.line for r in broken)
    assert import_csv_exports(spark, "nowhere", target) == imported


def test_jobs_run_on_imported_tables(spark, delivery):
    imported = import_csv_exports(spark, str(delivery[0]), new_run_dir(spark, "test-import-run"))
    run = GoalRun(spark, "nowhere", store=False, staged=staged_tables(imported))
    assert run.clean_goals.collect() == clean_goals(run.staged_goals).collect()
    assert run.clean_pledges.count() == 1 and run.clean_strava.count() == 0


def test_broken_lines_are_set_apart_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **kwargs: (seen.append(spark.conf.get(setting)), write(self, *args, **kwargs))[1])
    before = spark.conf.get(setting, None)
    write_apart(spark.range(100).selectExpr("id", "id % 10 = 0 AS broken"), str(tmp_path / "t"), "broken", 2)
    assert seen == ["2"] and spark.conf.get(setting, None) == before
    assert [spark.read.parquet(str(tmp_path / f"t/broken={b}")).count() for b in ("true", "false")] == [10, 90]
