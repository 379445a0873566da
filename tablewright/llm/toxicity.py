"""Toxicity scores by weak supervision: many weak voters, a label model, a linear classifier.

1. Voters are lexicon entries and patterns: whole words and word beginnings that
   occur clearly more often in texts labelled toxic.
2. A generative label model learns from how the voters agree, without labels,
   how often each one fires on toxic and on clean texts. Voters that fire
   together more than their accuracies explain are correlated and share one vote.
3. A linear classifier learns from the label model's posteriors and scores texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can become voters; they catch inflected forms.
BEGINNINGS = (4, 5, 6, 7, 8)
MAX_VOTERS = 400
#: A voter occurs in so many toxic texts at least, and so many times more often there than in clean texts.
LEAST_TOXIC, LEAST_LIFT = 5, 20
_REMEMBERED = 500_000


def patterns_of(word: str) -> list[str]:
    """The patterns that a word matches: itself, and its beginnings (marked by a star)."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def text_patterns(text: str | None) -> set[str]:
    words = set(_WORD.findall(text.lower())) if text else ()
    return {p for word in words for p in patterns_of(word)}


@dataclass
class ToxicityModel:
    """Weights of voter patterns and a bias, on the scale of log-odds."""

    weights: dict[str, float]
    bias: float


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each pattern occurs, summed within the task."""

    def flush() -> pa.RecordBatch:
        names = list(toxic.keys() | clean.keys())
        batch = pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[p] for p in names], pa.int64()), pa.array([clean[p] for p in names], pa.int64())], names=["pattern", "toxic", "clean"])
        toxic.clear()
        clean.clear()
        return batch

    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update(text_patterns(text))
            if len(toxic) + len(clean) > 1_000_000:
                yield flush()
    yield flush()


def find_voters(labelled: DataFrame, n_toxic: int, n_clean: int, max_voters: int = MAX_VOTERS) -> list[str]:
    """The patterns that tell most about toxic texts, one for each family of words with a common beginning."""
    counts = labelled.mapInArrow(_count_patterns, "pattern string, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    found = counts.where((F.col("toxic") >= LEAST_TOXIC) & (lift >= LEAST_LIFT)).orderBy((F.col("toxic") * F.log(lift)).desc(), "pattern")
    voters: list[str] = []
    for row in found.limit(10 * max_voters).select("pattern").collect():
        stem = row.pattern.rstrip("*")
        if len(voters) < max_voters and not any(stem.startswith(v.rstrip("*")) or v.startswith(stem) for v in voters):
            voters.append(row.pattern)
    return voters


def label_model(votes: np.ndarray, prior: float, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each text being toxic, and each voter's number of correlated voters (itself included).

    ``votes`` has a row per text and a column per voter, which says toxic (1) or
    abstains (0). Expectation maximisation alternates between the posteriors and each voter's
    rates of firing on toxic and on clean texts, at least as far apart as asked of a voter. A text on which all abstain
    counts by how often that happens to either kind. Voters whose joint firing on
    toxic texts goes beyond their rates are correlated, and share one vote.
    """
    silent = ~votes.any(1)
    posterior = np.where(silent, prior / 10, 0.9)
    share = np.ones(votes.shape[1])
    for step in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic = (posterior @ votes + 0.5) / toxic
        on_clean = np.minimum(((1 - posterior) @ votes + 0.5) / clean, on_toxic / LEAST_LIFT)
        if step == 2:
            apart = np.sqrt(posterior)[:, None] * (votes - on_toxic)
            together = apart.T @ apart
            spread = np.sqrt(np.diag(together)) + 1e-12
            share = 1 / (together / np.outer(spread, spread) > 0.5).sum(1).clip(1)
        quiet = np.log((posterior[silent].sum() + 0.5) / toxic) - np.log(((1 - posterior)[silent].sum() + 0.5) / clean)
        odds = np.log(prior / (1 - prior)) + votes @ (np.log(on_toxic / on_clean) * share) + silent * quiet
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior, 1 / share


def linear_classifier(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-5, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets with a small ridge penalty, by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    ridge = np.r_[np.full(features.shape[1], penalty * len(x)), 1e-9]
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-6), x.T @ (targets - p) - ridge * beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn from ``text`` of documents and ``toxic`` (0 or 1) of labels, joined on ``doc_id``.

    Uses about ``max_labelled`` labelled rows, chosen by a hash of the id. Labels
    serve to find voters and to know the share of toxic texts; what the classifier
    learns from are the label model's posteriors. Rows with a NULL text or label don't count.
    Without any toxic or any clean text, every text gets the prior's score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null and doc_id is not null")
    part = max_labelled / max(1, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    labelled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(labels), "doc_id")  # about max_labelled rows
    counts = dict(labelled.groupBy("toxic").count().collect())
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    prior = min(max((n_toxic + 0.5) / (n_toxic + n_clean + 1), 1e-4), 0.5)
    names = find_voters(labelled, n_toxic, n_clean) if n_toxic and n_clean else []
    if not names:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(names)}
        for batch in batches:
            fired = [sorted(place[p] for p in text_patterns(text) & place.keys()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32()))], names=["fired"])

    fired = labelled.select("text").mapInArrow(vote, "fired array<int>").toArrow().column("fired").to_pylist()
    votes = np.zeros((len(fired), len(names)))
    for row, own in enumerate(fired):
        votes[row, own] = 1
    posterior, _ = label_model(votes, prior)
    weights, bias = linear_classifier(votes, posterior)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights, strict=True) if abs(w) > 1e-6}, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score each text between 0 and 1; higher means likelier toxic.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on). NULL and
    empty texts get the score of a text in which no voter fires.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, bias), hits = shared.value, {}
        for batch in batches:
            odds = []
            for text in batch.column("text").to_pylist():
                words = set(_WORD.findall(text.lower())) if text else set()
                if len(hits) > _REMEMBERED:
                    hits = {}
                for word in words.difference(hits):
                    hits[word] = [p for p in patterns_of(word) if p in weights]
                fired = {p for own in map(hits.__getitem__, words) if own for p in own}
                odds.append(bias + sum(weights[p] for p in sorted(fired)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
