"""The churn model: its labels, what its features may know, and how well it ranks users."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablewright.plans import queries
from tablewright.plans.model import active_user_features
from tablewright.plans.reference_sql import _DP, _with
from tablewright.plans.warehouse import Warehouse

from .conftest import data_dir
from .frames import duck

LABELS = _with(*_DP) + """
SELECT user_id, CAST(count(*) FILTER (WHERE logged_at >= TIMESTAMP '2019-07-01') = 0 AS INTEGER) FROM dp
WHERE logged_at >= TIMESTAMP '2019-07-01' - INTERVAL 90 DAY AND logged_at < TIMESTAMP '2019-07-01' + INTERVAL 90 DAY
GROUP BY user_id HAVING min(logged_at) < TIMESTAMP '2019-07-01'"""


def test_churn_scores_cover_active_users_and_rank_them_well(spark):
    folder = data_dir("sf0.1")
    scores = queries.user_churn_model(spark, folder).cache()
    assert sorted((r.user_id, r.churned) for r in scores.collect()) == sorted(duck(folder).sql(LABELS).fetchall())
    assert scores.where("p_churn NOT BETWEEN 0 AND 1").isEmpty()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_churn", labelCol="churned").evaluate(scores) >= 0.85


def test_churn_features_ignore_what_comes_after_the_cutoff(spark):
    cutoff = dt.date(2019, 7, 1)
    wh = Warehouse(spark, data_dir("sf0.001"), store=False)
    full = active_user_features(wh, cutoff).drop("churned")
    known = {
        "stg_goals": wh.clean_goals.where(F.col("created_at") < F.lit(cutoff)).withColumns({"end_date": F.lit(None).cast("timestamp_ntz"), "completion_status": F.lit(2)}),
        "stg_datapoints": wh.clean_datapoints.where(F.col("logged_at") < F.lit(cutoff)),
    }
    earlier = active_user_features(Warehouse(spark, "", store=False, staged=known), cutoff).drop("churned")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, earlier.collect()))
    assert full.count() > 0
