"""Every job with a DuckDB restatement returns the same rows as that SQL, on sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from tablewright.plans import queries
from tablewright.plans.reference_sql import reference_sql

from .conftest import data_dir
from .frames import duck, duck_rows, multiset_diff, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    got = getattr(queries, name)(spark, folder)
    want = duck_rows(duck(folder), SQL[name])
    assert multiset_diff(spark_rows(got), want) == ""


@pytest.mark.parametrize("name", sorted(n for n in SQL if not n.startswith("stream_")))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison on a small copy of the exports rich in NULLs, repeats and repeated keys."""
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row copy of the exports")
    got = getattr(queries, name)(spark, folder)
    want = duck_rows(duck(folder), SQL[name])
    assert multiset_diff(spark_rows(got), want) == ""
