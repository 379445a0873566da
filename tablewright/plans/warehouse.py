"""The normalized warehouse: seventeen tables, their key graph and its checks.

:class:`Warehouse` extends a run with the built tables. ``build_warehouse``
writes all seventeen, checks the 17 primary and 21 foreign keys on the written
tables, and only then publishes the set, so readers see all tables of a run or
none; in strict mode any violation stops the run before that.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.integrity import lookup_id_violations, primary_key_violations, repeated_id_violations, shared_key_violations
from tablewright.operators.reshape import union_all
from tablewright.plans import normalize as N
from tablewright.plans.context import GoalRun
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.vocabularies import seed_vocabularies
from tablewright.session import Workspace, new_run_dir
from tablewright.sources.storage import Part, TableSet, new_files, open_set, publish_set


class Warehouse(GoalRun):
    """A run that also builds the normalized tables (each written once when ``store``)."""

    @property
    def vocab(self) -> dict[str, DataFrame]:
        if "_vocab" not in self.__dict__:
            self.__dict__["_vocab"] = seed_vocabularies(self.spark)
        return self.__dict__["_vocab"]

    @property
    def autodata_integrations(self) -> DataFrame:
        return self.table("autodata_integrations", lambda: N.build_autodata_integrations(self.clean_goals))

    @property
    def goals(self) -> DataFrame:
        return self.table("goals", lambda: N.build_goals(self.clean_goals, self.vocab, self.autodata_integrations))

    @property
    def goal_rows(self) -> DataFrame:
        """The goals table without its integration id, for analyses that never read it."""
        if "goals" in self._tables:
            return self.goals.drop("autodata_id")
        return self.table("goal_rows", lambda: N.build_goals(self.clean_goals, self.vocab), store=False)

    @property
    def users(self) -> DataFrame:
        return self.table("users", lambda: N.build_users(self.clean_goals, self.vocab["premium_plans"]))

    @property
    def activities(self) -> DataFrame:
        return self.table("activities", lambda: N.build_activities(self.clean_strava, self.vocab["activity_groups"]))

    @property
    def datapoints(self) -> DataFrame:
        return self.table("datapoints", lambda: N.build_datapoints(self.clean_datapoints))

    @property
    def datapoint_rows(self) -> DataFrame:
        """The datapoint fact rows without their surrogate id, for analyses that never read it."""
        return self.clean_datapoints.drop("data_source")

    @property
    def pledges(self) -> DataFrame:
        return self.table("pledges", lambda: N.build_pledges(self.clean_pledges, self.vocab["events"]))

    @property
    def slope_history(self) -> DataFrame:
        return self.table("slope_history", lambda: N.build_slope_history(self.clean_slope_history))

    @property
    def strava_autodata(self) -> DataFrame:
        return self.table(
            "strava_autodata",
            lambda: N.build_strava_autodata(self.clean_strava, self.activities, self.vocab["strava_metrics"]),
        )

    @property
    def fitbit_autodata(self) -> DataFrame:
        return self.table(
            "fitbit_autodata", lambda: N.build_fitbit_autodata(self.clean_fitbit, self.vocab["fitbit_metrics"])
        )

    @property
    def pledge_rows(self) -> DataFrame:
        return self.table("pledge_rows", lambda: N.encode_pledges(self.clean_pledges, self.vocab["events"]), store=False)

    @property
    def strava_rows(self) -> DataFrame:
        return self.table(
            "strava_rows",
            lambda: N.encode_strava_autodata(self.clean_strava, self.activities, self.vocab["strava_metrics"]),
            store=False,
        )

    @property
    def fitbit_rows(self) -> DataFrame:
        return self.table(
            "fitbit_rows", lambda: N.encode_fitbit_autodata(self.clean_fitbit, self.vocab["fitbit_metrics"]), store=False
        )

    def normalized_rows(self) -> dict[str, DataFrame]:
        """The seventeen tables with facts lacking their surrogate ids, for checks that never read them."""
        tables = {
            "users": self.users,
            "goals": self.goals,
            "datapoints": self.datapoint_rows,
            "pledges": self.pledge_rows,
            "slope_history": self.clean_slope_history.drop("data_source"),
            "strava_autodata": self.strava_rows,
            "fitbit_autodata": self.fitbit_rows,
            "autodata_integrations": self.autodata_integrations,
            "activities": self.activities,
        }
        tables.update(self.vocab)
        return tables

    def build_all(self, threads: int = 4) -> None:
        """Build every table, submitting independent tables as concurrent Spark jobs.

        Tables are built in waves so that each wave only reads tables of
        earlier waves; within a wave, jobs run side by side and fill the slots
        that a single job's last tasks leave idle.
        """
        waves = [
            ["clean_goals", "clean_datapoints", "clean_pledges", "clean_slope_history", "clean_fitbit", "clean_strava"],
            ["autodata_integrations", "users", "activities", "datapoints", "pledges", "slope_history", "fitbit_autodata"],
            ["goals", "strava_autodata"],
        ]
        self.vocab
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for wave in waves:
                list(pool.map(lambda name: getattr(self, name), wave))

    def normalized(self) -> dict[str, DataFrame]:
        """All seventeen tables of the model, by name."""
        tables = {
            "users": self.users,
            "goals": self.goals,
            "datapoints": self.datapoints,
            "pledges": self.pledges,
            "slope_history": self.slope_history,
            "strava_autodata": self.strava_autodata,
            "fitbit_autodata": self.fitbit_autodata,
            "autodata_integrations": self.autodata_integrations,
            "activities": self.activities,
        }
        tables.update(self.vocab)
        return tables


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


CHILD_FACTS = ("datapoints", "pledges", "slope_history", "strava_autodata", "fitbit_autodata")

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    name: (GOAL_KEY if name == "goals" else ("id",))
    for name in (
        "users", "goals", "datapoints", "pledges", "slope_history", "strava_autodata", "fitbit_autodata",
        "autodata_integrations", "activities", "premium_plans", "completion_status", "goal_types",
        "data_sources", "events", "strava_metrics", "activity_groups", "fitbit_metrics",
    )
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("users", ("premium_plan_id",), "premium_plans", ("id",)),
    ForeignKey("goals", ("user_id",), "users", ("id",)),
    ForeignKey("goals", ("status_id",), "completion_status", ("id",)),
    ForeignKey("goals", ("goal_type_id",), "goal_types", ("id",)),
    ForeignKey("goals", ("autodata_id",), "autodata_integrations", ("id",)),
    ForeignKey("goals", ("data_source_id",), "data_sources", ("id",)),
    *[
        fk
        for child in CHILD_FACTS
        for fk in (
            ForeignKey(child, GOAL_KEY, "goals", GOAL_KEY),
            ForeignKey(child, ("user_id",), "users", ("id",)),
        )
    ],
    ForeignKey("pledges", ("event_id",), "events", ("id",)),
    ForeignKey("strava_autodata", ("metric_id",), "strava_metrics", ("id",)),
    ForeignKey("strava_autodata", ("activity_id",), "activities", ("id",)),
    ForeignKey("activities", ("group_id",), "activity_groups", ("id",)),
    ForeignKey("fitbit_autodata", ("metric_id",), "fitbit_metrics", ("id",)),
)

LOOKUP_REFERENCES = tuple(
    (fk.child, fk.columns[0], fk.parent, fk.parent_columns[0]) for fk in FOREIGN_KEYS if len(fk.columns) == 1
)


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per primary and foreign key: table_name, check_name, kind, violations.

    A primary key's violations are the rows whose key repeats or has a NULL
    part; a foreign key's are the child rows with a complete reference that
    matches no parent. All references of a table are checked in one pass over it, and the ids
    of fact tables without being shuffled.
    """
    spark = tables["goals"].sparkSession
    checks = [(name, "primary_key", "primary_key") for name in PRIMARY_KEYS]
    checks += [(fk.child, fk.parent, "foreign_key") for fk in FOREIGN_KEYS]
    found = [
        primary_key_violations(tables[name], keys).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("check_name"), "n"
        )
        for name, keys in PRIMARY_KEYS.items()
        if name not in CHILD_FACTS
    ]
    found.append(repeated_id_violations({name: tables[name] for name in CHILD_FACTS}).select("table_name", F.lit("primary_key").alias("check_name"), "n"))
    found.append(
        lookup_id_violations(tables, LOOKUP_REFERENCES).select(
            F.col("child").alias("table_name"), F.col("parent").alias("check_name"), "n"
        )
    )
    orphans = shared_key_violations({name: tables[name] for name in CHILD_FACTS}, tables["goals"], GOAL_KEY)
    found.append(orphans.select(F.col("child_table").alias("table_name"), F.lit("goals").alias("check_name"), "n"))
    totals = union_all(found).groupBy("table_name", "check_name").agg(F.sum("n").alias("_rows"))
    return (
        spark.createDataFrame(checks, "table_name string, check_name string, kind string")
        .join(totals, ["table_name", "check_name"], "left")
        .select("table_name", "check_name", "kind", F.coalesce("_rows", F.lit(0)).cast("long").alias("violations"))
    )


_CHECK_SCHEMA = "table_name string, check_name string, kind string, violations long"


class KeyViolationError(RuntimeError):
    pass


def build_warehouse(
    spark: SparkSession, source_dir: str, target: str | None = None, strict: bool = False, delivery: str = "first"
) -> tuple[DataFrame, TableSet]:
    """Build, check and publish the seventeen tables in ``target``; returns (key checks, published tables).

    The cleaned staging tables are published beside them, in :func:`staging_folder`.

    A folder holds one set. If ``target`` has one already, it is checked and returned, and
    nothing is built; a run that stopped on its way is built again from the
    start. ``strict`` raises :class:`KeyViolationError` if any key check fails, in both cases.
    """
    target = target or new_run_dir(spark, "warehouse")
    published = open_set(spark, target)
    if published:
        return checked(published.tables(), strict), published

    def part(name: str, rows: int, with_ids: bool) -> Part:
        return Part(name, delivery, wh.workspace.path(name), rows, last_id=rows if with_ids else 0)

    wh = Warehouse(spark, source_dir, store=True, workspace=Workspace(spark, root=new_files(target, "build")))
    wh.build_all()
    written = {name: (wh.workspace.materialize(df, name) if name in wh.vocab else df) for name, df in wh.normalized().items()}
    checks = checked(written, strict)
    # Rows are counted from file footers.
    if open_set(spark, staging_folder(target)) is None:
        publish_set(spark, staging_folder(target), [part(name, wh.workspace.read(name).count(), False) for name in STAGING])
    return checks, publish_set(spark, target, [part(name, df.count(), name not in ("users", "goals")) for name, df in written.items()])


#: The cleaned staging tables, as a run stores them.
STAGING = ("stg_goals", "stg_datapoints", "stg_pledges", "stg_slope_history", "stg_fitbit_autodata", "stg_strava_autodata")


def staging_folder(target: str) -> str:
    """Where a build publishes the staging tables behind the set in ``target``."""
    return f"{target}/staging"


def checked(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """The key checks of written tables, computed once; with ``strict``, violations raise."""
    checks = key_checks(tables).collect()
    failing = [r for r in checks if r["violations"] > 0]
    if strict and failing:
        raise KeyViolationError(
            "key checks failed: " + ", ".join(f"{r['table_name']}->{r['check_name']}={r['violations']}" for r in failing)
        )
    return tables["goals"].sparkSession.createDataFrame(checks, _CHECK_SCHEMA)


def goal_key_violations(goals: DataFrame) -> DataFrame:
    """Goal keys that repeat or have a NULL part, with the rows carrying them."""
    return primary_key_violations(goals, list(GOAL_KEY))


def child_goal_orphans(wh: Warehouse, children: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per child table, complete goal keys that match no goal version, with their row counts."""
    children = children or {name: getattr(wh, name) for name in CHILD_FACTS}
    return shared_key_violations(children, wh.goal_rows, GOAL_KEY)


def single_column_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per single-column foreign key, child values with no parent, as text with their row counts."""
    found = lookup_id_violations(tables, LOOKUP_REFERENCES)
    return found.select(F.concat_ws(".", "child", "column").alias("foreign_key"), "value", "n")
