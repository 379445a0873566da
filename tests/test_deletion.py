"""Deleting users from all tables of a published set."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewright.plans.deletion import delete_users, left_behind
from tablewright.plans.warehouse import build_warehouse, checked, staging_folder
from tablewright.session import new_run_dir
from tablewright.sources.storage import open_set, publish_set, Part, new_files, write_counted

from .conftest import data_dir


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_users_are_deleted_from_published_and_staged_tables(spark):
    target = new_run_dir(spark, "test-delete")
    checks, before = build_warehouse(spark, data_dir("sf0.001"), target=target)
    names = sorted({r.user_id for r in before.read("datapoints").select("user_id").distinct().collect()})
    asked = {names[0], names[len(names) // 2], names[-1].upper(), "nobody", None}
    users = spark.createDataFrame([(n,) for n in [*asked, names[0]]], "u string")
    report, after = delete_users(spark, f"{target}/left", before, users)
    counts = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert len(counts) == 7 and counts["datapoints"][1] > 0
    for name in before.names():
        old, new = _rows(before.read(name)), _rows(after.read(name))
        if name not in counts:
            assert new == old and after.of(name) == before.of(name)
            continue
        column = before.read(name).columns.index("id" if name == "users" else "user_id")
        gone = Counter({row: n for row, n in old.items() if row[column] in asked})
        assert new == old - gone
        assert counts[name] == (old.total(), gone.total(), len({row[column] for row in gone}))
        assert after.rows(name) == new.total() and after.last_id(name) == before.last_id(name)
    violations = {(r.table_name, r.check_name): r.violations for r in checks.collect()}
    assert all(r.violations <= violations[r.table_name, r.check_name] for r in checked(after.tables()).collect())
    report, again = delete_users(spark, f"{target}/again", after, users)
    assert again == after and {r.deleted for r in report.collect()} == {0}
    assert set(left_behind(before, after)).isdisjoint(p.path for p in after.parts)
    _, staged = delete_users(spark, f"{target}/left/staging", open_set(spark, staging_folder(target)), users)
    assert len(staged.names()) == 6
    assert not any(r.user_id in asked for name in staged.names() for r in staged.read(name).select("user_id").distinct().collect())
    with pytest.raises(ValueError):
        delete_users(spark, f"{target}/left", before, users)


def test_broken_lines_of_users_are_deleted(spark):
    """The lines are made up; they begin with the user, as exported ones do."""
    folder = new_run_dir(spark, "test-lines")
    lines = spark.createDataFrame([("ann,TRUE",), ('"an,n",x',), ("bob,ann",)], "line string")
    path = new_files(folder, "quarantine")
    kept = publish_set(spark, folder, [Part("quarantine", "first", path, write_counted(lines, path))])
    _, left = delete_users(spark, f"{folder}/left", kept, spark.createDataFrame([("ann",), ("an,n",)], "user string"))
    assert [r.line for r in left.read("quarantine").collect()] == ["bob,ann"]
