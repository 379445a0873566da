"""Analyses checked against a plain-Python restatement on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from types import SimpleNamespace

from pyspark.sql import functions as F

from tablewright.plans import queries
from tablewright.plans.analytics import entry_streaks

D = dt.date
T = dt.datetime


def _brute_streaks(rows):
    days = defaultdict(set)
    for user, goal, created, entry in rows:
        if entry is not None:
            days[(user, goal, created)].add(entry)
    out = {}
    for key, ds in days.items():
        runs, ordered = [], sorted(ds)
        for d in ordered:
            if runs and (d - runs[-1][1]).days == 1:
                runs[-1][1] = d
            else:
                runs.append([d, d])
        lengths = [(b - a).days + 1 for a, b in runs]
        best = max(lengths)
        first_best = next(r for r, n in zip(runs, lengths) if n == best)
        out[key] = (len(ordered), len(runs), best, first_best[0], first_best[1], lengths[-1])
    return out


def test_entry_streaks_match_brute_force(spark):
    c1, c2 = T(2019, 1, 1, 8), T(2019, 2, 1, 9)
    rows = [
        # runs 1-3, 5, 7-9: two longest runs of 3, the earliest wins; latest run is 3
        *[("u1", "g1", c1, D(2019, 1, d)) for d in (1, 2, 3, 5, 7, 8, 9)],
        ("u1", "g1", c1, D(2019, 1, 2)),  # repeated day counts once
        ("u1", "g1", c1, None),  # no entry day: ignored
        # same goal name, another version: a run across a month end
        *[("u1", "g1", c2, d) for d in (D(2019, 1, 31), D(2019, 2, 1), D(2019, 3, 1))],
        ("u2", None, c1, D(2019, 6, 1)),  # a NULL key part still forms its own group
        ("u2", None, c1, D(2019, 6, 2)),
        ("u3", "g9", c1, D(2019, 6, 1)),  # a single day
    ]
    df = spark.createDataFrame(
        rows, "user_id string, goal_id string, created_at timestamp_ntz, entry_date date"
    ).withColumn("value", F.lit(1.0))
    got = {
        (r.user_id, r.goal_id, r.created_at): (
            r.entry_days, r.streaks, r.longest_streak, r.longest_start, r.longest_end, r.last_streak
        )
        for r in entry_streaks(df).collect()
    }
    assert got == _brute_streaks(rows)
    assert got[("u1", "g1", c1)] == (7, 3, 3, D(2019, 1, 1), D(2019, 1, 3), 3)
    assert got[("u1", "g1", c2)] == (3, 2, 2, D(2019, 1, 31), D(2019, 2, 1), 1)


def test_derailments_by_month_counts_lost_goals_and_their_users(spark, monkeypatch):
    rows = [("u1", 1, T(2019, 1, 31, 23)), ("u1", 1, T(2019, 1, 2)), ("u2", 1, T(2019, 2, 1)), ("u2", 2, T(2019, 2, 1)), ("u3", 1, None)]
    goals = spark.createDataFrame(rows, "user_id string, status_id int, end_date timestamp_ntz")
    monkeypatch.setattr(queries, "_lazy", lambda spark, source_dir: SimpleNamespace(goal_rows=goals))
    assert sorted(map(tuple, queries.derailments_by_month(spark, "").collect())) == [(D(2019, 1, 1), 2, 1), (D(2019, 2, 1), 1, 1)]
