"""Which goal versions derail, and which users stop logging data.

Goals are scored by a logistic model on attributes known when a goal starts. Rows are finished goal versions (every row of the key lost, or every row won).
Each row is scored by a model fitted on the other folds only (cross-fitting on
a hash of the goal key), so no score has seen its own label. Features are the
goal type, slope, respite days, no-excuses flag, feed, integration, and the
user's card flag and plan; nothing known only later (end date, updates,
outcome) enters. Users are scored in the same way by a random forest, on what they
did before a cutoff. Training uses Spark ML, which fits on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_all
from tablewright.plans.schemas import GOAL_KEY
from tablewright.plans.warehouse import Warehouse

GK = list(GOAL_KEY)
CATEGORICAL = ["goal_type_id", "data_source_id", "autodata_id", "premium_plan_id"]
NUMERIC = ["slope", "respite_days", "has_no_excuses", "has_credit_card"]


def finished_goal_features(wh: Warehouse) -> DataFrame:
    """One row per complete goal key whose rows all share status lost or all won, with features."""
    g = wh.goals.where(F.col("user_id").isNotNull() & F.col("goal_id").isNotNull() & F.col("created_at").isNotNull())
    per_key = g.groupBy(*GK).agg(
        F.min("status_id").alias("_lo"),
        F.max("status_id").alias("_hi"),
        F.min(F.struct("data_source_id", "goal_type_id", "slope", "respite_days", "has_no_excuses", "autodata_id")).alias("_f"),
    )
    finished = per_key.where((F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(1, 2))
    users = wh.users.select(F.col("id").alias("user_id"), "has_credit_card", "premium_plan_id")
    return finished.join(users, "user_id", "left").select(
        *GK,
        F.when(F.col("_lo") == 1, 1).otherwise(0).cast("int").alias("lost"),
        *[F.col(f"_f.{c}").alias(c) for c in ("goal_type_id", "data_source_id", "autodata_id")],
        "premium_plan_id",
        F.coalesce(F.col("_f.slope"), F.lit(0.0)).cast("double").alias("slope"),
        F.coalesce(F.col("_f.respite_days"), F.lit(0)).cast("double").alias("respite_days"),
        F.col("_f.has_no_excuses").cast("double").alias("has_no_excuses"),
        F.coalesce(F.col("has_credit_card"), F.lit(False)).cast("double").alias("has_credit_card"),
    )


def _encoded(df: DataFrame) -> DataFrame:
    # 0 stands for "unknown" in every categorical feature.
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in CATEGORICAL})


def goal_outcome_scores(wh: Warehouse, folds: int = 3, seed: int = 7) -> DataFrame:
    """``lost`` and an out-of-fold ``p_lost`` for every finished goal version.

    The feature encoding (one-hot vocabularies) never reads the label, so it
    is fitted once on all rows; only the regression is fitted per fold.
    """
    fold = F.pmod(F.xxhash64(*GK, F.lit(seed)), F.lit(folds))
    data = _encoded(finished_goal_features(wh)).withColumn("_fold", fold).checkpoint(eager=True)
    encoder = OneHotEncoder(
        inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep", dropLast=False
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    features = Pipeline(stages=[encoder, assembler]).fit(data).transform(data).select(*GK, "lost", "features", "_fold")
    lr = LogisticRegression(labelCol="lost", featuresCol="features", regParam=0.01, maxIter=30, standardization=True)
    return _scored_out_of_fold(features, lr, [*GK, "lost"], "p_lost", folds)


def _scored_out_of_fold(features: DataFrame, classifier: Estimator, keep: list[str], name: str, folds: int) -> DataFrame:
    """Each row's chance of label 1 by a model fitted on the rows of the other folds."""
    parts = []
    for k in range(folds):
        model = classifier.fit(features.where(F.col("_fold") != k))
        part = model.transform(features.where(F.col("_fold") == k))
        parts.append(part.select(*keep, vector_to_array("probability")[1].alias(name)))
    return union_all(parts)


#: Days before the cutoff over which a user's active days are counted.
SPANS = (7, 14, 30, 60, 90)


def active_user_features(wh: Warehouse, cutoff: dt.date, days: int = 90) -> DataFrame:
    """One row per user who logged data in the `days` before the cutoff (00:00 UTC).

    ``churned`` is 1 if nothing follows in as many days from the cutoff on. All other columns
    only use datapoints logged, and goal versions created, before the cutoff.
    """
    # Days until the cutoff: 1 for the day before it, 0 and less from the cutoff on.
    ago = F.datediff(F.lit(cutoff), F.to_date("logged_at"))
    logged = wh.datapoint_rows.where(ago > -days).groupBy("user_id", ago.alias("ago")).agg(F.count("*").alias("n"))
    before = F.col("ago") > 0
    per_user = logged.groupBy("user_id").agg(
        F.min(F.when(before, F.col("ago"))).alias("last_ago"),
        F.max(F.when(before, F.col("ago"))).alias("first_ago"),
        F.count_if(before).alias("days_ever"),
        F.log1p(F.sum(F.when(before & (F.col("ago") <= days), F.col("n")))).alias("entries"),
        *[F.count_if(before & (F.col("ago") <= span)).alias(f"days_{span}") for span in SPANS],
        F.when(F.count_if(~before) > 0, 0).otherwise(1).alias("churned"),
    ).where(F.col("last_ago") <= days)
    age = F.datediff(F.lit(cutoff), "created_at")
    goals = wh.goal_rows.where(age > 0).groupBy("user_id").agg(
        F.count_distinct("goal_id", "created_at").alias("versions"), F.min(age).alias("newest_goal"), F.max(age).alias("oldest_goal")
    )
    return per_user.join(goals, "user_id", "left")


def churn_scores(wh: Warehouse, cutoff: dt.date = dt.date(2019, 7, 1), folds: int = 3, seed: int = 7) -> DataFrame:
    """``churned`` and an out-of-fold ``p_churn`` for every user active before the cutoff.

    Fitting needs users with either label among those of any two folds.
    """
    data = active_user_features(wh, cutoff).fillna(0)
    inputs = [c for c in data.columns if c not in ("user_id", "churned")]
    fold = F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(folds))
    features = VectorAssembler(inputCols=inputs, outputCol="features").transform(data.withColumn("_fold", fold))
    features = features.select("user_id", "churned", "features", "_fold").checkpoint(eager=True)
    trees = RandomForestClassifier(labelCol="churned", featuresCol="features", numTrees=60, maxDepth=6, minInstancesPerNode=10, seed=seed)
    return _scored_out_of_fold(features, trees, ["user_id", "churned"], "p_churn", folds)
