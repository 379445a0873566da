"""Analyses of the normalized goal-tracking data: outcomes, engagement, retention, revenue.

All are grouped aggregates whose partial (map-side) phase shrinks each hot key
to one row per task before the shuffle; joins between tables happen after
aggregation, on already-small per-key results. Facts are read without their
surrogate id when an analysis does not need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.duplicates import keep_first
from tablewright.operators.reshape import filter_rows, union_all
from tablewright.plans import vocabularies as voc
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.warehouse import Warehouse

GK = list(GOAL_KEY)


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a ``timestamp_ntz``."""
    return F.trunc(F.to_date(ts), "month")


def _rate(won: str, lost: str) -> Column:
    total = F.col(won) + F.col(lost)
    return F.when(total > 0, F.col(won).cast("double") / total)


def complete(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def goal_success_rate_by_type(wh: Warehouse) -> DataFrame:
    """Won, lost and ongoing goal versions per goal type, and the win rate among finished ones."""
    g = wh.goal_rows
    return (
        g.groupBy("goal_type_id")
        .agg(
            F.count_if(F.col("status_id") == 2).alias("won"),
            F.count_if(F.col("status_id") == 1).alias("lost"),
            F.count_if(F.col("status_id") == 3).alias("ongoing"),
        )
        .withColumn("win_rate", _rate("won", "lost"))
    )


def win_rate_by_plan(wh: Warehouse) -> DataFrame:
    """Outcomes per plan recorded on the goal version (lower-cased; free when none)."""
    g = wh.clean_goals
    return (
        g.groupBy(F.coalesce(F.lower("premium_plan"), F.lit("free")).alias("plan"))
        .agg(
            F.count_if(F.col("completion_status") == 1).alias("won"),
            F.count_if(F.col("completion_status") == 0).alias("lost"),
            F.count_if(F.col("completion_status") == 2).alias("ongoing"),
        )
        .withColumn("win_rate", _rate("won", "lost"))
    )


def derailments_by_month(wh: Warehouse) -> DataFrame:
    """Lost goal versions per calendar month of their end, with the users affected."""
    lost = wh.goal_rows.where((F.col("status_id") == 1) & F.col("end_date").isNotNull())
    return lost.groupBy(month_of(F.col("end_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("derailments"), F.count_distinct("user_id").alias("users")
    )


def premium_plan_subscribers(wh: Warehouse) -> DataFrame:
    """Distinct users per premium plan seen on their goal versions, plus free users, with the fee."""
    plans = wh.vocab["premium_plans"].select(F.col("type").alias("plan"), "monthly_fee")
    free = wh.spark.createDataFrame([("free",)], "plan string").select(
        "plan", F.lit(0).cast("decimal(10,2)").alias("monthly_fee")
    )
    catalog = plans.unionByName(free)
    plan = F.lower("premium_plan")
    held = (
        # NULL means free; a plan that is only called so is none of the catalog's.
        wh.clean_goals.select("user_id", F.when(plan.isNull(), "free").when(plan != "free", plan).alias("plan"))
        .groupBy("plan")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return catalog.join(held, "plan", "left").select(
        "plan", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"), "monthly_fee"
    )


def tracking_method_share(wh: Warehouse) -> DataFrame:
    """Share of goal versions per integration, or manual entry."""
    names = wh.autodata_integrations.select(F.col("id").alias("autodata_id"), F.col("name").alias("method"))
    counted = wh.goals.groupBy("autodata_id").agg(F.count(F.lit(1)).alias("goals"))
    joined = counted.join(names, "autodata_id", "left").select(
        F.coalesce(F.col("method"), F.lit("manual")).alias("method"), "goals"
    )
    merged = joined.groupBy("method").agg(F.sum("goals").cast("long").alias("goals"))
    total = F.sum("goals").over(Window.partitionBy(F.lit(0)))
    return merged.withColumn("share", F.col("goals") / total)


def datapoint_entry_hours(wh: Warehouse) -> DataFrame:
    """Datapoints per feed and UTC hour of day."""
    d = wh.clean_datapoints.where(F.col("logged_at").isNotNull())
    return d.groupBy("data_source", F.hour("logged_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def monthly_active_users(wh: Warehouse) -> DataFrame:
    """Distinct users logging at least one datapoint per calendar month."""
    d = wh.datapoint_rows.where(F.col("logged_at").isNotNull())
    return d.groupBy(month_of(F.col("logged_at")).alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("datapoints")
    )


def approx_monthly_active_users(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Monthly active users estimated with HyperLogLog++ (relative standard error ``rsd``)."""
    d = wh.datapoint_rows.where(F.col("logged_at").isNotNull())
    return d.groupBy(month_of(F.col("logged_at")).alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est"),
        F.count(F.lit(1)).alias("datapoints"),
    )


def approx_value_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of values per feed; rank error at most 1/``accuracy``."""
    d = wh.clean_datapoints.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return d.groupBy("data_source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "data_source", "n", F.col("_q")[0].cast("float").alias("p50"), F.col("_q")[1].cast("float").alias("p90")
    )


def monthly_cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each first-goal-month cohort logging data in each later month."""
    cohorts = (
        wh.clean_goals.where(F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(month_of(F.min("created_at")).alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        wh.datapoint_rows.where(F.col("logged_at").isNotNull())
        .select("user_id", month_of(F.col("logged_at")).alias("activity_month"))
        .distinct()
    )
    joined = active.join(cohorts, "user_id").where(F.col("activity_month") >= F.col("cohort_month"))
    counted = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    months = (F.year("activity_month") - F.year("cohort_month")) * 12 + F.month("activity_month") - F.month("cohort_month")
    # One row per cohort month: bounded by the calendar span, not by the data volume.
    return counted.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        "activity_month",
        months.cast("int").alias("months_since"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def pledge_amounts_by_event(wh: Warehouse) -> DataFrame:
    """Pledge changes per event label and UTC month: count, total and largest amount."""
    events = wh.vocab["events"].select(F.col("id").alias("event_id"), F.col("type").alias("event"))
    # The event vocabulary is a fixed list of nine labels.
    p = wh.pledge_rows.join(F.broadcast(events), "event_id", "left")
    return p.groupBy(
        F.coalesce(F.col("event"), F.lit("none")).alias("event"), month_of(F.col("logged_at")).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("pledges"),
        F.sum("new_amount").cast("decimal(20,2)").alias("total_amount"),
        F.max("new_amount").alias("max_amount"),
    )


def strava_activity_mix(wh: Warehouse) -> DataFrame:
    """Rows and distinct complete goal keys per activity group and metric."""
    return wh.clean_strava.groupBy("activity_group", "metrics").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*GK).alias("goals")
    )


def fitbit_metric_mix(wh: Warehouse) -> DataFrame:
    """Rows and distinct users per fitbit metric."""
    return wh.clean_fitbit.groupBy("metrics").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )


def backdated_entries(wh: Warehouse, min_days: int = 2) -> DataFrame:
    """Datapoints whose entry day lies ``min_days`` or more before their UTC log day."""
    d = wh.clean_datapoints.where(F.col("logged_at").isNotNull() & F.col("entry_date").isNotNull())
    back = F.datediff(F.to_date("logged_at"), F.col("entry_date"))
    return (
        d.withColumn("days_back", back.cast("int"))
        .where(F.col("days_back") >= min_days)
        .groupBy("data_source", "days_back")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
    )


def _child_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*GK).agg(F.count(F.lit(1)).alias(name))


def goal_children_counts(wh: Warehouse) -> DataFrame:
    """Per complete goal key of the goals table, its rows in each of the five child tables."""
    keys = wh.goal_rows.where(complete(GK)).select(*GK).distinct()
    children = {
        "datapoints": wh.datapoint_rows,
        "pledges": wh.clean_pledges,
        "slope_segments": wh.clean_slope_history,
        "strava_rows": wh.clean_strava,
        "fitbit_rows": wh.clean_fitbit,
    }
    out = keys
    for name, df in children.items():
        out = out.join(_child_counts(df.where(complete(GK)), name), GK, "left")
    return out.select(*GK, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in children])


def goal_datapoint_stats(wh: Warehouse) -> DataFrame:
    """Per goal key of the datapoints: rows, total value, first/last log time, entry days."""
    return wh.datapoint_rows.groupBy(*GK).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("value").cast("double")).alias("total"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        F.count_distinct("entry_date").alias("entry_days"),
    )


def daily_goal_totals(datapoints: DataFrame) -> DataFrame:
    """Per goal key and entry day: rows, total value and largest value."""
    return (
        datapoints.where(F.col("entry_date").isNotNull())
        .groupBy(*GK, "entry_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("value").cast("double")).alias("total"),
            F.max("value").alias("max_value"),
        )
    )


def user_engagement(wh: Warehouse) -> DataFrame:
    """Per user: goals, versions, datapoints, active days and logging span."""
    goals = wh.goal_rows.groupBy("user_id").agg(
        F.count_distinct("goal_id").alias("goals"),
        F.count_distinct(F.when(F.col("created_at").isNotNull(), F.struct("goal_id", "created_at"))).alias("versions"),
    )
    points = wh.datapoint_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("datapoints"),
        F.count_distinct("entry_date").alias("active_days"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    users = wh.users.select(F.col("id").alias("user_id"))
    return (
        users.join(goals, "user_id", "left")
        .join(points, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("goals", F.lit(0)).cast("long").alias("goals"),
            F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
            F.coalesce("datapoints", F.lit(0)).cast("long").alias("datapoints"),
            F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
            "first_logged",
            "last_logged",
        )
    )


def first_entry_delay(wh: Warehouse) -> DataFrame:
    """Seconds from each goal version's creation to its first datapoint."""
    keys = wh.goal_rows.where(complete(GK)).select(*GK).distinct()
    first = wh.datapoint_rows.where(complete(GK)).groupBy(*GK).agg(F.min("logged_at").alias("first_logged"))
    return keys.join(first, GK, "left").select(
        *GK,
        "first_logged",
        F.expr("CAST(CAST(first_logged - created_at AS INTERVAL SECOND) AS BIGINT)").alias("delay_seconds"),
    )


def goal_streaks(wh: Warehouse) -> DataFrame:
    """Per goal key of the datapoints: runs of consecutive entry days (see :func:`entry_streaks`)."""
    return entry_streaks(wh.datapoint_rows)


def entry_streaks(datapoints: DataFrame) -> DataFrame:
    """Per goal key: runs of consecutive entry days.

    Returns entry days, number of runs, the longest run (earliest on ties) with
    its first and last day, and the length of the run holding the latest entry
    day. Repeated datapoints on one day are first collapsed by a grouped
    distinct, whose map-side phase shrinks even a goal holding a large share of
    all rows before the shuffle; the window then sees at most one row per
    calendar day per goal. Within a run, ``entry_date - row_number`` is
    constant, so each run is one group.
    """
    days = datapoints.where(F.col("entry_date").isNotNull()).select(*GK, "entry_date").distinct()
    position = F.row_number().over(Window.partitionBy(*GK).orderBy("entry_date"))
    runs = (
        days.withColumn("run", F.date_sub(F.col("entry_date"), position))
        .groupBy(*GK, "run")
        .agg(
            F.min("entry_date").alias("first_day"),
            F.max("entry_date").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
        )
    )
    longest_first = F.struct(F.col("days"), F.negative(F.unix_date("first_day")))
    return runs.groupBy(*GK).agg(
        F.sum("days").cast("long").alias("entry_days"),
        F.count(F.lit(1)).alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.max_by("first_day", longest_first).alias("longest_start"),
        F.max_by("last_day", longest_first).alias("longest_end"),
        F.max_by("days", "first_day").alias("last_streak"),
    )


def slope_rate_changes(wh: Warehouse) -> DataFrame:
    """Per goal key: path segments, span of segment ends and range of rates."""
    return wh.clean_slope_history.groupBy(*GK).agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("end_date").alias("first_end"),
        F.max("end_date").alias("last_end"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count_distinct("rate").alias("distinct_rates"),
    )


def top_users_by_datapoints(wh: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` users with the most datapoints, ranked (ties by user id).

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so no task sorts all users.
    """
    counts = wh.datapoint_rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("datapoints"))
    top = counts.orderBy(F.col("datapoints").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("datapoints").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "datapoints")


def user_plan_spans(wh: Warehouse) -> DataFrame:
    """When each plan first and last appears on a user's goal versions."""
    g = wh.clean_goals.where(F.col("created_at").isNotNull())
    return g.groupBy("user_id", F.coalesce(F.lower("premium_plan"), F.lit("none")).alias("plan")).agg(
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"), F.count(F.lit(1)).alias("rows")
    )


def user_attribute_conflicts(wh: Warehouse) -> DataFrame:
    """Users whose cleaned goal rows disagree on plan (ignoring case) or card flag."""
    return (
        wh.clean_goals.groupBy("user_id")
        .agg(
            F.count_distinct(F.lower("premium_plan")).alias("plans"),
            F.count_distinct("has_credit_card").alias("card_values"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where((F.col("plans") > 1) | (F.col("card_values") > 1))
    )


def goal_versions(wh: Warehouse) -> DataFrame:
    """Per goal: distinct creation instants, rows, feeds, first and last version."""
    return wh.clean_goals.groupBy("user_id", "goal_id").agg(
        F.count_distinct("created_at").alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count_distinct("data_source").alias("feeds"),
    )


#: Labels that each column is looked up among.
VOCABULARIES = {
    "premium_plan": [plan for plan, _ in voc.PREMIUM_PLANS],
    "goal_type": voc.GOAL_TYPES,
    "event": voc.EVENTS,
    "strava_metric": voc.STRAVA_METRICS,
    "fitbit_metric": voc.FITBIT_METRICS,
    "activity_type": [activity for group in voc.ACTIVITY_TAXONOMY.values() for activity in group],
}


def label_vocabulary_violations(wh: Warehouse) -> DataFrame:
    """Cleaned labels that a vocabulary lookup cannot match, per column, with row counts."""
    def unmatched(df: DataFrame, column: str, name: str) -> DataFrame:
        known = [v.lower() for v in VOCABULARIES[name]]
        c = F.col(column)
        # Activities are grouped by their exact spelling.
        unknown = F.col("activity_group").isNull() if name == "activity_type" else ~F.lower(c).isin(known)
        return (
            df.where(c.isNotNull() & unknown)
            .groupBy(c.alias("label"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("column_name"), "label", "n")
        )

    parts = [
        unmatched(wh.clean_goals, "premium_plan", "premium_plan"),
        unmatched(wh.clean_goals, "goal_type", "goal_type"),
        unmatched(wh.clean_pledges, "event", "event"),
        unmatched(wh.clean_strava, "metrics", "strava_metric"),
        unmatched(wh.clean_fitbit, "metrics", "fitbit_metric"),
        unmatched(wh.clean_strava, "activity_type", "activity_type"),
    ]
    return union_all(parts)


def suggest_label_aliases(wh: Warehouse) -> DataFrame:
    """For each label without a vocabulary entry, the entry that takes the fewest changes of a character.

    Case doesn't count; of equally near entries the first in code-point order is suggested.
    """
    labels = label_vocabulary_violations(wh)
    entries = F.create_map(*[x for name, own in VOCABULARIES.items() for x in (F.lit(name), F.array(*map(F.lit, own)))])
    ranked = F.transform(
        entries[F.col("column_name")],
        lambda entry: F.struct(F.levenshtein(F.lower("label"), F.lower(entry)).alias("distance"), entry.alias("suggestion")),
    )
    nearest = labels.withColumn("nearest", F.array_min(ranked))
    return nearest.select("column_name", "label", "n", "nearest.suggestion", "nearest.distance")


def latest_goal_versions(wh: Warehouse) -> DataFrame:
    """Per goal, the whole goal row with the latest creation time, then the latest update."""
    g = filter_rows(wh.goals, F.col("created_at").isNotNull())
    return keep_first(g, ["user_id", "goal_id"], [F.col("created_at"), F.col("updated_at")], latest=True)


def priced_derailments(wh: Warehouse) -> DataFrame:
    """Lost goal versions with an end date, each with the pledge in force when it ended.

    A derailment counts once however many copies of it were exported (with the
    first of their plans, lower-cased, 'free' when none). Its ``charge`` is the
    latest non-NULL pledge amount logged at or before the end for that goal key
    (an as-of lookup), NULL if there is none.
    """
    lost = (
        wh.clean_goals.where((F.col("completion_status") == 0) & F.col("end_date").isNotNull() & complete(GK))
        .select(*GK, "end_date", F.coalesce(F.lower("premium_plan"), F.lit("free")).alias("plan"))
        .groupBy(*GK, "end_date")
        .agg(F.min("plan").alias("plan"))
    )
    pledges = wh.clean_pledges.where(complete([*GK, "logged_at", "new_amount"])).select(*GK, "logged_at", "new_amount")
    priced = (
        lost.join(pledges, GK)
        .where(F.col("logged_at") <= F.col("end_date"))
        .groupBy(*GK, "end_date")
        .agg(F.max_by("new_amount", F.struct("logged_at", "new_amount")).alias("charge"))
    )
    return lost.join(priced, [*GK, "end_date"], "left")


def derailment_revenue(wh: Warehouse) -> DataFrame:
    """Estimated derailment charges per UTC month of derailment and premium plan.

    Derailments with no pledge before their end count in ``derailments`` but
    charge nothing, and are counted in ``unpriced``.
    """
    return (
        priced_derailments(wh)
        .groupBy(month_of(F.col("end_date")).alias("month"), "plan")
        .agg(
            F.count("*").alias("derailments"),
            F.count_if(F.col("charge").isNull()).alias("unpriced"),
            F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )
