"""One run over a folder of raw exports: raw scans, staged and cleaned tables, built tables.

A :class:`GoalRun` memoizes each derived table for the run. With
``store=True`` a cleaned or built table is written once into the run's
workspace and every later consumer scans the stored copy; with ``store=False``
tables stay lazy plans, so Catalyst can prune columns and push filters from the
final query all the way into the raw Parquet scans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import cleaning
from tablewright.plans.schemas import GOAL_KEY, RAW_SCHEMAS, RAW_TABLES
from tablewright.session import Workspace
from tablewright.sources.raw import read_raw


class GoalExports:
    """The ten raw exports, each a Parquet file or folder named ``{name}.parquet`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, pattern: str = "{folder}/{name}.parquet", fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pattern = pattern
        self.fmt = fmt

    def location(self, name: str) -> str:
        return self.pattern.format(folder=self.folder, name=name)

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.location(name), RAW_SCHEMAS[name], self.fmt)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in RAW_TABLES}


class _Raw(dict):
    def __init__(self, exports: GoalExports):
        super().__init__()
        self._exports = exports

    def __missing__(self, name: str) -> DataFrame:
        df = self._exports.read(name)
        self[name] = df
        return df


class GoalRun:
    """Lazily built tables of one run, each computed (and, if ``store``, written) once."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store: bool = True,
        workspace: Workspace | None = None,
        exports: GoalExports | None = None,
        staged: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.exports = exports or GoalExports(spark, source_dir)
        self.raw = _Raw(self.exports)
        self.store = store
        self.workspace = workspace or Workspace(spark, label="goals")
        #: Tables that exist already, such as staging tables that an import has stored.
        self._tables: dict[str, DataFrame] = dict(staged or {})

    def table(self, name: str, build: Callable[[], DataFrame], store: bool | None = None, together: Sequence[str] | None = None) -> DataFrame:
        """A table of this run, built once. If it is stored, each file has rows that agree in ``together`` side by side, which takes less space."""
        if name not in self._tables:
            df = build()
            if self.store if store is None else store:
                df = self.workspace.materialize(df.sortWithinPartitions(*together) if together else df, name)
            self._tables[name] = df
        return self._tables[name]

    # staged, raw text: never stored, they are one projection over the scans
    @property
    def staged_goals(self) -> DataFrame:
        return self.table("staged_goals", lambda: cleaning.stage_goal_feeds(self.raw), store=False)

    @property
    def staged_datapoints(self) -> DataFrame:
        return self.table("staged_datapoints", lambda: cleaning.stage_datapoint_feeds(self.raw), store=False)

    @property
    def staged_pledges(self) -> DataFrame:
        return self.table("staged_pledges", lambda: cleaning.stage_pledges(self.raw), store=False)

    @property
    def staged_slope_history(self) -> DataFrame:
        return self.table("staged_slope_history", lambda: cleaning.stage_slope_history(self.raw), store=False)

    @property
    def staged_fitbit(self) -> DataFrame:
        return self.table("staged_fitbit", lambda: cleaning.stage_fitbit_autodata(self.raw), store=False)

    @property
    def staged_strava(self) -> DataFrame:
        return self.table("staged_strava", lambda: cleaning.stage_strava_autodata(self.raw), store=False)

    # cleaned staging tables
    @property
    def clean_goals(self) -> DataFrame:
        return self.table("stg_goals", lambda: cleaning.clean_goals(self.staged_goals))

    @property
    def clean_datapoints(self) -> DataFrame:
        return self.table("stg_datapoints", lambda: cleaning.clean_datapoints(self.staged_datapoints), together=GOAL_KEY)

    @property
    def clean_pledges(self) -> DataFrame:
        return self.table("stg_pledges", lambda: cleaning.clean_pledges(self.staged_pledges), together=GOAL_KEY)

    @property
    def clean_slope_history(self) -> DataFrame:
        return self.table("stg_slope_history", lambda: cleaning.clean_slope_history(self.staged_slope_history), together=GOAL_KEY)

    @property
    def clean_fitbit(self) -> DataFrame:
        return self.table("stg_fitbit_autodata", lambda: cleaning.clean_fitbit_autodata(self.staged_fitbit))

    @property
    def clean_strava(self) -> DataFrame:
        return self.table("stg_strava_autodata", lambda: cleaning.clean_strava_autodata(self.staged_strava))
