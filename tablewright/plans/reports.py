"""Revenue, commitment and retention reports for marketing, product and operations.

Facts are reduced to one row per key and day before they meet another table,
so a user or goal with a large share of all rows brings few rows to a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans import vocabularies as voc
from tablewright.plans.analytics import GK, complete, derailment_revenue, month_of, priced_derailments
from tablewright.plans.warehouse import Warehouse

REPORT_YEAR = 2019


def _months(year: int) -> Column:
    return F.array(*[F.lit(dt.date(year, month, 1)) for month in range(1, 13)])


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def _zero_if_null(name: str, kind: str = "long") -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)


def _plans(wh: Warehouse) -> DataFrame:
    return wh.vocab["premium_plans"].select(F.col("id").alias("plan_id"), F.col("type").alias("plan"), "monthly_fee")


def user_plans(wh: Warehouse, months: Column) -> DataFrame:
    """The subscription of each user in each of `months`: plan_id, plan and monthly_fee.

    A goal version runs from its creation to its end. In each month a user has
    the plan of the newest version that runs in it; on ties the plan with the
    higher fee, then the one listed first. Users without a listed plan have no row.
    """
    goals = wh.clean_goals.where("created_at IS NOT NULL").select("user_id", "created_at", "end_date", F.lower("premium_plan").alias("plan"))

    def runs_in(month: Column) -> Column:
        return (F.col("created_at") < F.add_months(month, 1)) & (F.col("end_date").isNull() | (F.col("end_date") >= month))

    newest = F.struct("created_at", F.coalesce("monthly_fee", F.lit(0)), -F.coalesce("plan_id", F.lit(0)))
    # The plans are a fixed list of five.
    plans = F.broadcast(_plans(wh))
    return (
        goals.join(plans, "plan", "left")
        .withColumn("month", F.explode(F.filter(months, runs_in)))
        .groupBy("user_id", "month")
        .agg(F.max_by("plan_id", newest).alias("plan_id"))
        .join(plans, "plan_id")
    )


def subscription_revenue(wh: Warehouse, year: int = REPORT_YEAR) -> DataFrame:
    """Subscribers and fees per month of a year and premium plan (see :func:`user_plans`), with a row for each."""
    subscribers = user_plans(wh, _months(year)).groupBy("month", "plan_id").agg(F.count("*").alias("subscribers"))
    listed = _plans(wh).withColumn("month", F.explode(_months(year)))
    return listed.join(subscribers, ["month", "plan_id"], "left").select(
        "month",
        "plan",
        _zero_if_null("subscribers"),
        (F.coalesce("subscribers", F.lit(0)) * F.col("monthly_fee")).cast("decimal(20,2)").alias("revenue"),
    )


CHANGES = ["started", "upgraded", "switched", "downgraded", "cancelled"]


def subscription_changes(wh: Warehouse, year: int = REPORT_YEAR) -> DataFrame:
    """Users who start, change or cancel a premium plan in each month of a year, and what that does to revenue.

    Each month is compared with the one before (see :func:`user_plans`). Every month and change has a row.
    """
    december = F.array(F.lit(dt.date(year - 1, 12, 1)))
    held = user_plans(wh, F.concat(december, _months(year)))
    # A user has at most thirteen months here.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("plan_id", "monthly_fee"))))
    compared = (
        held.groupBy("user_id")
        .agg(by_month.alias("held"))
        .select("held", F.explode(_months(year)).alias("month"))
        .select("month", F.col("held")[F.col("month")].alias("new"), F.col("held")[F.add_months("month", -1)].alias("old"))
    )
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "started")
        .when(F.col("new").isNull() & F.col("old").isNotNull(), "cancelled")
        .when(F.col("new.monthly_fee") > F.col("old.monthly_fee"), "upgraded")
        .when(F.col("new.monthly_fee") < F.col("old.monthly_fee"), "downgraded")
        .when(F.col("new.plan_id") != F.col("old.plan_id"), "switched")
    )
    difference = F.coalesce("new.monthly_fee", F.lit(0)) - F.coalesce("old.monthly_fee", F.lit(0))
    counted = compared.groupBy("month", change.alias("change")).agg(F.count("*").alias("users"), F.sum(difference).alias("revenue_change"))
    listed = wh.spark.range(1).select(F.explode(_months(year)).alias("month")).withColumn("change", F.explode(F.lit(CHANGES)))
    return listed.join(counted, ["month", "change"], "left").select(
        "month", "change", _zero_if_null("users"), _zero_if_null("revenue_change", "decimal(20,2)")
    )


def revenue_by_engagement(wh: Warehouse, year: int = REPORT_YEAR) -> DataFrame:
    """What users paid in a year, in fees and derailment charges, by the number of months in which they logged data.

    Counts every user with a goal. There is a row for each number of months from 0 to 12.
    """
    in_year = F.year("logged_at") == year
    # One bit for each month, so that a user with very many datapoints costs one number a task.
    active = wh.datapoint_rows.where(in_year).groupBy("user_id").agg(F.expr("bit_count(bit_or(shiftleft(1, month(logged_at))))").alias("months_active"))
    fees = user_plans(wh, _months(year)).groupBy("user_id").agg(F.sum("monthly_fee").alias("fees"))
    charges = priced_derailments(wh).where(F.year("end_date") == year).groupBy("user_id").agg(F.sum("charge").alias("charges"))
    users = wh.clean_goals.select("user_id").distinct()
    for part in (active, fees, charges):
        users = users.join(part, "user_id", "left")
    totals = users.groupBy(_zero_if_null("months_active", "int")).agg(
        F.count("*").alias("users"), F.sum("fees").alias("subscription_revenue"), F.sum("charges").alias("charge_revenue")
    )
    listed = wh.spark.range(13).select(F.col("id").cast("int").alias("months_active"))
    result = listed.join(totals, "months_active", "left").select(
        "months_active", _zero_if_null("users"), *[_zero_if_null(c, "decimal(20,2)") for c in ("subscription_revenue", "charge_revenue")]
    )
    paid = (F.col("subscription_revenue") + F.col("charge_revenue")).cast("double")
    return result.withColumn("revenue_per_user", F.when(F.col("users") > 0, paid / F.col("users")))


def derailment_survival(wh: Warehouse) -> DataFrame:
    """Estimated share of goal versions still on track by age in weeks, per goal type (Kaplan-Meier).

    A version is observed until it ends, a running one until the latest update of any goal. Ended
    versions without an end date are left out, as are those that end before they begin.
    There is a row for each week in which a version of the type derailed.
    """
    data_end = wh.goal_rows.agg(F.max("updated_at")).scalar()
    until = F.coalesce("end_date", F.when(F.col("status_id") == 3, data_end))
    versions = wh.goal_rows.where("created_at IS NOT NULL").select(*GK, "goal_type_id", "status_id", "end_date").distinct()
    ages = (
        versions.withColumn("until", until)
        .where("until >= created_at")
        .groupBy("goal_type_id", F.expr("CAST(extract(DAY FROM until - created_at) DIV 7 AS INT)").alias("week"))
        .agg(F.count("*").alias("observed"), F.count_if(F.col("status_id") == 1).alias("derailed"))
    )
    # From here on there is one row for each type and week.
    weeks = Window.partitionBy("goal_type_id")
    ages = ages.withColumn("at_risk", F.sum("observed").over(weeks.orderBy(F.col("week").desc())))
    survival = F.product(1 - F.col("derailed") / F.col("at_risk")).over(weeks.orderBy("week"))
    return ages.withColumn("survival", survival).where("derailed > 0").select("goal_type_id", "week", "at_risk", "derailed", "survival")


def goal_analysis_table(wh: Warehouse) -> DataFrame:
    """Each goal version with its labels spelled out and measures from all child tables.

    Labels come from the version's latest updated row; of tied rows the one whose labels sort first counts.
    """
    goal_type = F.lower("goal_type")
    labels = F.struct(
        F.coalesce(F.lower("premium_plan"), F.lit("free")).alias("plan"),
        F.element_at(F.lit(["lost", "won", "ongoing"]), F.col("completion_status") + 1).alias("status"),
        "end_date",
        F.when(goal_type.isin([name.lower() for name in voc.GOAL_TYPES]), goal_type).alias("goal_type"),
    )
    latest_first = F.struct(F.col("updated_at").isNull(), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - updated_at"), labels.alias("labels"))
    goals = wh.clean_goals.where(complete(GK)).groupBy(*GK).agg(F.min(latest_first)["labels"].alias("labels")).select(*GK, "labels.*")
    tracked = wh.clean_strava.select(*GK, F.lit("activity").alias("kind"), F.col("activity_type").alias("label")).unionByName(
        wh.clean_fitbit.select(*GK, F.lit("metric").alias("kind"), F.col("metrics").alias("label"))
    )
    measures = [
        (wh.datapoint_rows, [F.count("*").alias("entries"), F.count_distinct("entry_date").alias("entry_days"), F.max("logged_at").alias("last_logged")]),
        (wh.clean_pledges, [F.max("new_amount").alias("top_pledge")]),
        (wh.clean_slope_history.withColumnRenamed("end_date", "path_end"), [F.max("path_end").alias("path_end")]),
        (tracked, [F.count_distinct("kind", "label").alias("tracked")]),
    ]
    for child, measured in measures:
        goals = goals.join(child.where(complete(GK)).groupBy(*GK).agg(*measured), GK, "left")
    return goals.select(
        *GK, "plan", "status", "end_date", "goal_type", _zero_if_null("entries"), _zero_if_null("entry_days"),
        "last_logged", "top_pledge", "path_end", _zero_if_null("tracked"),
    )


def pledge_escalation(wh: Warehouse) -> DataFrame:
    """How often and by how much each goal version's pledge rose before its first derailment.

    Pledges logged at one instant count as one, the largest. Falls are not deducted.
    """
    derailed = F.min(F.when(F.col("status_id") == 1, F.col("end_date")))
    goals = wh.goal_rows.where(complete(GK)).groupBy(*GK).agg(derailed.alias("derailed_at"))
    pledges = wh.clean_pledges.where(complete([*GK, "logged_at", "new_amount"])).groupBy(*GK, "logged_at").agg(F.max("new_amount").alias("amount"))
    before = F.lag("amount").over(Window.partitionBy(*GK).orderBy("logged_at"))
    rises = pledges.withColumn("rise", F.col("amount") - before).where("rise > 0")
    counted = F.col("derailed_at").isNull() | (F.col("logged_at") < F.col("derailed_at"))
    return (
        goals.join(rises, GK, "left")
        .groupBy(*GK, "derailed_at")
        .agg(F.count(F.when(counted, F.col("rise"))).alias("rises"), F.sum(F.when(counted, F.col("rise"))).alias("total_rise"))
        .select(*GK, "derailed_at", "rises", _zero_if_null("total_rise", "decimal(20,2)"))
    )


def goal_entry_gaps(datapoints: DataFrame) -> DataFrame:
    """Per goal version, the longest pause between entry days and the day it began (the earliest on ties)."""
    days = datapoints.where("entry_date IS NOT NULL").select(*GK, "entry_date").distinct()
    following = F.lead("entry_date").over(Window.partitionBy(*GK).orderBy("entry_date"))
    gaps = days.withColumn("gap", F.datediff(following, "entry_date"))
    longest = F.when(F.col("gap").isNotNull(), F.struct("gap", -F.unix_date("entry_date")))
    return gaps.groupBy(*GK).agg(F.max("gap").alias("longest_gap"), F.max_by("entry_date", longest).alias("gap_start"))


def datapoint_outliers(datapoints: DataFrame, factor: int = 100) -> DataFrame:
    """Datapoints of more than `factor` times their goal version's median absolute value.

    A median below 1 counts as 1 in the comparison. Medians are exact; equal
    values are counted before the sort, which can spill.
    """
    size = F.abs(F.col("value").cast("double"))
    points = datapoints.where("value IS NOT NULL")
    counts = points.groupBy(*GK, size.alias("size")).agg(F.count("*").alias("n"))
    goal = Window.partitionBy(*GK)
    placed = counts.select(*GK, "size", "n", F.sum("n").over(goal.orderBy("size")).alias("last"), F.sum("n").over(goal).alias("total"))

    def at(rank: str) -> Column:
        return F.min(F.when(F.col("last") >= F.expr(rank), F.col("size")))

    typical = placed.groupBy(*GK).agg(((at("(total + 1) DIV 2") + at("total DIV 2 + 1")) / 2).alias("typical"))
    same_goal = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in GK]
    # No smaller value can be an outlier, so few rows reach the join.
    large = points.where(size > factor).alias("p")
    return large.join(typical.alias("t"), same_goal).where(size > factor * F.greatest("typical", F.lit(1.0))).select("p.*", "typical")


def _logged_days(datapoints: DataFrame) -> DataFrame:
    """First and last log time per user and UTC day."""
    logged = datapoints.where("logged_at IS NOT NULL").groupBy("user_id", F.to_date("logged_at").alias("day"))
    return logged.agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))


def retention_by_early_engagement(wh: Warehouse) -> DataFrame:
    """Share of users still logging 90 to 180 days after their first goal, by active days in the first 30.

    Users whose 180 days aren't over when the data ends are left out.
    """
    starts = wh.clean_goals.where("created_at IS NOT NULL").groupBy("user_id").agg(F.min("created_at").alias("start"))
    data_end = wh.datapoint_rows.agg(F.max("logged_at")).scalar()
    known = starts.where(F.col("start") + _days(180) <= data_end)

    def logged_between(first: int, end: int) -> Column:
        # A day holds at most one of the two bounds, so its first and last log time decide.
        return (F.col("last") >= F.col("start") + _days(first)) & (F.col("first") < F.col("start") + _days(end))

    users = known.join(_logged_days(wh.datapoint_rows), "user_id", "left").groupBy("user_id").agg(
        F.count_if(logged_between(0, 30)).cast("int").alias("early_days"),
        F.coalesce(F.max(logged_between(90, 180)), F.lit(False)).alias("retained"),
    )
    result = users.groupBy("early_days").agg(F.count("*").alias("users"), F.count_if("retained").alias("retained"))
    return result.withColumn("retention", F.col("retained") / F.col("users"))


def retention_after_charge(wh: Warehouse, days: int = 30) -> DataFrame:
    """Share of derailments whose user logs data again within `days`, by amount charged.

    Derailments whose following days aren't over when the data ends are left out.
    """
    data_end = wh.datapoint_rows.agg(F.max("logged_at")).scalar()
    charged = priced_derailments(wh).where(F.col("end_date") + _days(days) <= data_end)
    derailments = charged.select("user_id", F.col("end_date").alias("at"), F.lit(False).alias("logged"), F.col("charge").cast("decimal(10,2)").alias("amount"))
    # A day's first and last log time are enough to tell whether anything follows within whole days.
    logs = _logged_days(wh.datapoint_rows).select("user_id", F.explode(F.array("first", "last")).alias("at"), F.lit(True).alias("logged"))
    later = Window.partitionBy("user_id").orderBy(F.col("at").desc(), "logged").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = derailments.unionByName(logs, allowMissingColumns=True).withColumn("next_log", F.min(F.when(F.col("logged"), F.col("at"))).over(later))
    result = events.where("NOT logged").groupBy("amount").agg(
        F.count("*").alias("derailments"), F.count_if(F.col("next_log") <= F.col("at") + _days(days)).alias("returned")
    )
    return result.withColumn("return_rate", F.col("returned") / F.col("derailments"))


def monthly_platform_report(wh: Warehouse, year: int = REPORT_YEAR) -> DataFrame:
    """Growth, engagement, goal outcomes and revenue per month of a year."""
    months = wh.spark.range(1).select(F.explode(_months(year)).alias("month"))
    first_goal = wh.clean_goals.groupBy("user_id").agg(month_of(F.min("created_at")).alias("month"))
    active = wh.datapoint_rows.select("user_id", month_of(F.col("logged_at")).alias("month")).where("month IS NOT NULL").distinct()
    previous = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    active = active.withColumn("returning", F.coalesce(previous == F.add_months("month", -1), F.lit(False)))
    started = wh.goal_rows.select(*GK).distinct().groupBy(month_of(F.col("created_at")).alias("month"))
    ended = wh.goal_rows.select(*GK, "end_date", "status_id").distinct().groupBy(month_of(F.col("end_date")).alias("month"))
    parts = [
        first_goal.groupBy("month").agg(F.count("*").alias("new_users")),
        active.groupBy("month").agg(F.count("*").alias("active_users"), F.count_if("returning").alias("returning_users")),
        started.agg(F.count("*").alias("goals_started")),
        ended.agg(F.count_if(F.col("status_id") == 2).alias("won"), F.count_if(F.col("status_id") == 1).alias("derailments")),
        subscription_revenue(wh, year).groupBy("month").agg(F.sum("subscribers").alias("subscribers"), F.sum("revenue").alias("subscription_revenue")),
        derailment_revenue(wh).groupBy("month").agg(F.sum("revenue").alias("charge_revenue")),
    ]
    counts = ["new_users", "active_users", "returning_users", "goals_started", "won", "derailments", "subscribers"]
    # Each part has one row per month.
    for part in parts:
        months = months.join(F.broadcast(part), "month", "left")
    return months.select("month", *map(_zero_if_null, counts), *[_zero_if_null(c, "decimal(20,2)") for c in ("subscription_revenue", "charge_revenue")])
