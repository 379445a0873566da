"""Jobs give the same result for every kind of input, and the command line keeps a warehouse up to date."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tablewright.__main__ import main
from tablewright.plans import queries
from tablewright.plans.context import GoalExports
from tablewright.plans.schemas import RAW_TABLES
from tablewright.plans.warehouse import build_warehouse, staging_folder
from tablewright.session import new_run_dir
from tablewright.sources.raw import CSV_OPTIONS
from tablewright.sources.storage import open_set

from .conftest import data_dir

JOBS = ["goal_success_rate_by_type", "monthly_active_users", "pledge_amounts_by_event"]


def _results(spark, source, jobs=JOBS):
    return [Counter(map(tuple, getattr(queries, job)(spark, source).collect())) for job in jobs]


@pytest.fixture(scope="module")
def expected(spark):
    return _results(spark, data_dir("sf0.001"))


def test_jobs_read_csv_exports(spark, expected):
    folder = new_run_dir(spark, "test-csv")
    for name, df in GoalExports(spark, data_dir("sf0.001")).all().items():
        df.write.options(**CSV_OPTIONS, emptyValue='""').csv(f"{folder}/{name}.csv")
    assert _results(spark, f"csv:{folder}") == expected


def test_jobs_read_catalog_tables(spark, expected):
    place = new_run_dir(spark, "test-catalog")
    spark.sql(f"CREATE DATABASE goal_exports_test LOCATION '{place}'")
    try:
        for name in RAW_TABLES:
            spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.saveAsTable(f"goal_exports_test.{name}")
        assert _results(spark, "table:goal_exports_test") == expected
    finally:
        spark.sql("DROP DATABASE goal_exports_test CASCADE")


def test_command_line_refreshes_and_deletes(spark, expected, tmp_path, capsys):
    target = new_run_dir(spark, "test-commands")
    build_warehouse(spark, data_dir("sf0.001"), target=f"{target}/1", delivery="1")
    assert _results(spark, staging_folder(f"{target}/1")) == expected
    assert main(["refresh", staging_folder(f"{target}/1"), f"{target}/1", f"{target}/2", "--delivery", "2"]) == 0
    first, second = open_set(spark, f"{target}/1"), open_set(spark, f"{target}/2")
    assert second.deliveries() == {"1", "2"}
    assert second.rows("users") == first.rows("users") and second.rows("datapoints") == 2 * first.rows("datapoints")
    user = second.read("users").first().id
    requests = os.path.join(tmp_path, "requests.csv")
    with open(requests, "w", encoding="utf-8") as out:
        out.write(f'"{user}"\n')
    assert main(["delete-users", requests, f"{target}/2", f"{target}/3"]) == 0
    assert open_set(spark, f"{target}/3").rows("users") == first.rows("users") - 1
    assert "deleted_users" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["delete-users", requests, f"{target}/nowhere", f"{target}/4"])
