"""Copies of the published tables under pseudonyms."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter
from datetime import datetime

import pytest

from tablewright.plans.pseudonyms import Pseudonyms, identity_report, pseudonymize
from tablewright.plans.warehouse import CHILD_FACTS, build_warehouse
from tablewright.session import new_run_dir
from tablewright.sources.storage import Part, TableSet, open_set

from .conftest import data_dir

# A made-up key for this test.
KEY = b"not a secret: made up for tests"


def _pseudonym(text: str) -> str:
    return hmac.new(KEY, text.encode(), hashlib.sha256).hexdigest()


def test_pseudonyms_are_hmacs_and_keep_the_key_out_of_plans(spark):
    # Made-up names, with a space, another case, and a letter moved from the user to the goal.
    names = [("anna", "run"), ("Anna", "run"), ("anna ", "run"), ("annar", "un"), ("zoë", "läufe"), (None, "run"), ("bo", None)]
    df = Pseudonyms(spark, KEY).replace(spark.createDataFrame(names, "user_id string, goal_id string"), "goals")
    want = []
    for user, goal in names:
        owner = _pseudonym(f"user:{user}") if user is not None else None
        want.append((owner, _pseudonym(f"goal:{owner or ''}/{goal}") if goal is not None else None))
    assert [tuple(r) for r in df.collect()] == want
    assert len(set(want)) == len(names)
    plan = df._jdf.queryExecution().toString()
    pads = [bytes(b ^ pad for b in KEY) for pad in (0x36, 0x5C)]
    assert not any(form in plan for k in (KEY, *pads) for form in (k.hex(), k.hex().upper(), k.decode("latin-1")))


def test_copy_differs_in_names_only(spark):
    target = new_run_dir(spark, "test-pseudonyms")
    _, tables = build_warehouse(spark, data_dir("sf0.001"), target=target)
    report, copy = pseudonymize(spark, f"{target}/copy", tables, KEY)
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, identity_report(tables).collect()))
    assert len(copy.names()) == 17 and not {p.path for p in copy.parts} & {p.path for p in tables.parts}

    def renamed(name, row):
        if name == "users":
            return row | {"id": _pseudonym(f"user:{row['id']}")}
        if "user_id" not in row:
            return row
        user = _pseudonym(f"user:{row['user_id']}")
        return row | {"user_id": user, "goal_id": _pseudonym(f"goal:{user}/{row['goal_id']}")}

    for name in tables.names():
        want = Counter(tuple(renamed(name, r.asDict()).values()) for r in tables.read(name).collect())
        assert Counter(map(tuple, copy.read(name).collect())) == want
        assert (copy.rows(name), copy.last_id(name)) == (tables.rows(name), tables.last_id(name))
    with pytest.raises(ValueError):
        pseudonymize(spark, f"{target}/copy", tables, KEY)
    with pytest.raises(ValueError):
        pseudonymize(spark, f"{target}/other", tables, b"short")
    assert open_set(spark, f"{target}/other") is None


def test_report_counts_long_names_once(spark):
    # Made-up names. Of the datapoints, one has no goal, one a NULL user, and two an incomplete key.
    goal, other = ("a", "run", datetime(2019, 1, 1)), ("b", "swim", datetime(2019, 1, 2))
    rows = {"users": [("a",), ("b",)], "goals": [goal, goal, other], "datapoints": [goal] * 3 + [("a", "run", datetime(2018, 1, 1)), (None, "run", None), ("c", None, None)]}
    root = new_run_dir(spark, "test-report")
    for name in ("users", "goals", *CHILD_FACTS):
        spark.createDataFrame(rows.get(name, []), "id string" if name == "users" else "user_id string, goal_id string, created_at timestamp_ntz").write.parquet(f"{root}/{name}")
    report = identity_report(TableSet(spark, tuple(Part(name, "first", f"{root}/{name}", 0) for name in ("users", "goals", *CHILD_FACTS))))
    found = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert found == {"users": (2, 2, 0, 0), "goals": (3, 2, 2, 0), "datapoints": (6, 2, 3, 1)} | {name: (0, 0, 0, 0) for name in CHILD_FACTS[1:]}
    # Every row travels under its names once.
    assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning(user_id") == 3
