from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.llm import mixing
from tablewright.llm.mixing import mix_sources


@pytest.fixture(scope="module")
def corpus(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 2600, "web").when(F.col("id") < 2900, "books").otherwise(None).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"), F.lit(1).alias("repeat"),
    )
    return rows.cache()


def tokens_of(mix):
    return {r.source: r.t for r in mix.groupBy("source").agg(F.sum("n_tokens").alias("t")).collect()}


def test_repeats_are_limited_and_every_document_is_used(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 50)
    mix = mix_sources(corpus, max_repeats=3).cache()
    uses = {r.source: (r.least, r.most) for r in mix.groupBy("source", "doc_id").count().groupBy("source").agg(F.min("count").alias("least"), F.max("count").alias("most")).collect()}
    assert uses["web"] == (1, 1) and uses[None] == (3, 3) and 1 <= uses["books"][0] <= uses["books"][1] <= 3
    assert mix.select("doc_id").distinct().count() == 3000
    assert mix.where("position < 0 or position >= 1").count() == 0
    assert mix.select("doc_id", "repeat").distinct().count() == mix.count()


def test_budget_and_entropy_are_met(corpus):
    found = tokens_of(mix_sources(corpus, max_repeats=1e9, entropy=0.9, budget=9000))
    shares = [t / sum(found.values()) for t in found.values()]
    assert abs(-sum(p * math.log(p) for p in shares) - 0.9) < 0.01
    assert abs(sum(found.values()) - 9000) <= 3 * 7


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b b"), (3, "", "")], "doc_id long, text string, source string")
    assert {r.doc_id for r in mix_sources(rows).collect()} == {1, 2, 3}
    assert mix_sources(rows.limit(0)).count() == 0
