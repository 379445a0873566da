"""Refreshing the warehouse: ids last, repeats change nothing, and all tables move together."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.plans import refresh as R
from tablewright.plans.incremental import merge_latest
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.warehouse import KeyViolationError, Warehouse
from tablewright.session import new_run_dir
from tablewright.sources.storage import open_set

from .conftest import data_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    """Two deliveries, split by a hash so that entries new to the second one have low ids in a full build."""
    cleaned = R.cleaned_delivery(Warehouse(spark, data_dir("sf0.001"), store=True))
    late = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    return {n: df.where(~late) for n, df in cleaned.items()}, {n: df.where(late) for n, df in cleaned.items()}


@pytest.fixture(scope="module")
def refreshed(spark, deliveries):
    root = new_run_dir(spark, "test-refresh")
    checks, before = R.refresh_warehouse(spark, f"{root}/1", deliveries[0], "first")
    after_checks, after = R.refresh_warehouse(spark, f"{root}/2", deliveries[1], "second", previous=before)
    return root, before, after, checks, after_checks


def test_published_rows_and_ids_stay(refreshed):
    _, before, after, _, _ = refreshed
    for name in R.GROWING:
        old, new = (Counter(map(tuple, s.read(name).collect())) for s in (before, after))
        if name != "goals":
            assert not old - new, name
        assert (before.rows(name), after.rows(name)) == (old.total(), new.total())
        if name not in ("goals", "users"):
            assert sorted(r.id for r in after.read(name).select("id").collect()) == list(range(1, new.total() + 1))


def test_refreshed_tables_equal_all_deliveries_at_once(deliveries, refreshed):
    after = refreshed[2]
    both = {name: df.unionByName(deliveries[1][name]) for name, df in deliveries[0].items()}
    assert after.rows("datapoints") == both["clean_datapoints"].count()
    assert after.rows("goals") == merge_latest(both["clean_goals"], list(GOAL_KEY), "updated_at").count()
    assert after.rows("users") == both["clean_goals"].select("user_id").distinct().count()
    assert after.rows("activities") == both["clean_strava"].select("activity_type").distinct().count()
    names = [r.name.lower() for r in after.read("autodata_integrations").collect()]
    assert sorted(names) == sorted(r[0] for r in both["clean_goals"].select(F.lower("autodata_source")).distinct().collect() if r[0])
    # Lookup ids lead to the labels of the delivery they came with.
    integrations = {r.id: r.name.lower() for r in after.read("autodata_integrations").collect()}
    goals = Counter(integrations.get(r.autodata_id) for r in after.read("goals").collect())
    latest = merge_latest(both["clean_goals"], list(GOAL_KEY), "updated_at")
    assert goals == Counter(r.autodata_source and r.autodata_source.lower() for r in latest.collect())


def test_checks_and_repeats(spark, deliveries, refreshed):
    root, before, after, checks, after_checks = refreshed
    assert checks.count() == after_checks.count() == 38
    assert all(r.violations == 0 for r in after_checks.where("kind = 'primary_key' and table_name != 'goals'").collect())
    _, again = R.refresh_warehouse(spark, f"{root}/3", deliveries[1], "second", previous=after)
    assert again == after and open_set(spark, f"{root}/3") is None
    assert [tuple(r) for r in R.growth(after, again).collect()] == [(n, after.rows(n), after.rows(n)) for n in R.GROWING]
    with pytest.raises(KeyViolationError):
        R.refresh_warehouse(spark, f"{root}/4", deliveries[1], "third", previous=before, strict=True)
    assert open_set(spark, f"{root}/4") is None
