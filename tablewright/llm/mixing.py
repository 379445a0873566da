"""Mixing of sources: how often each document is used, and in which order.

A source's weight is its share of tokens raised to an exponent below 1, which
raises small sources. The exponent is the flattest one that meets a limit on
repetition, or the one that gives a wanted entropy. The weights become a plan:
each source is read in passes over its blocks, every pass in a new random order of
the blocks and of the documents in them, until the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.session import Workspace

#: Documents in a block, about; a block is ordered by one task.
BLOCK_DOCUMENTS = 5_000
#: The exponent's interval shrinks by this factor in each search step.
_SECTIONS = 16


def mixing_exponent(totals: DataFrame, budget: float | None, max_repeats: float, entropy: float | None) -> tuple[float, float]:
    """The exponent and the token budget of the mix.

    ``totals`` has one row per source with ``tokens`` > 0. Both the repetition
    of the smallest source and the entropy fall as the exponent grows from 0
    (equal weights) to 1 (weights as in the corpus), so an interval search finds
    the place where they meet their target. If even exponent 1 repeats a source
    more often than allowed, because the budget is that large, it is taken anyway.
    """
    total, least, most = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if total is None:
        return 1.0, 0.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    while high - low > 1e-7:
        steps = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        sums = totals.agg(*[F.sum(F.pow(share, F.lit(a))) for a in steps], *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in steps]).first()
        fits = []
        for a, norm, logs in zip(steps, sums, sums[len(steps) :], strict=False):
            spent = budget or _budget_for_one_pass(a, norm, most, total)
            repeats = (least / total) ** a / norm * spent / least
            too_even = entropy is not None and math.log(norm) - a * logs / norm > entropy
            fits.append(repeats <= max_repeats * (1 + 1e-9) and not too_even)
        first = fits.index(True) if True in fits else _SECTIONS
        if first == 0:
            high = low
        else:
            low, high = steps[first - 1], steps[first]
    norm = totals.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    return high, budget or _budget_for_one_pass(high, norm, most, total)


def _budget_for_one_pass(exponent: float, norm: float, most: int, total: int) -> float:
    """The smallest budget that uses every document of the largest source once."""
    return most / ((most / total) ** exponent / norm)


def mix_sources(documents: DataFrame, max_repeats: float = 4.0, entropy: float | None = None, budget: float | None = None, tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """Plan a training mix: one row for each use of a document.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. ``tokens`` is an
    expression for a document's size and defaults to its number of words.
    ``budget`` is the mix's size in tokens; by default it is the smallest that
    uses every document. ``entropy`` (nats) caps how even the weights are.

    Returns ``doc_id``, ``source``, ``repeat`` (0 for the first pass),
    ``n_tokens`` and ``position`` (0 to 1; sorted by it, sources alternate in
    their weights throughout the mix). Each source meets its budget within one
    document. Documents without words count as one token, so that none is lost. NULL is a source like any other. An
    empty table gives an empty plan. The same seed gives the same plan.
    """
    work = Workspace(documents.sparkSession, label="mix")
    size = F.regexp_count(F.col("text"), F.lit(r"\S+")) if tokens is None else tokens
    sizes = documents.select("doc_id", F.struct("source").alias("of"), F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("long").alias("n_tokens"))
    sizes = work.materialize(sizes, "sizes")
    totals = work.materialize(sizes.groupBy("of").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")), "totals")
    exponent, budget = mixing_exponent(totals, budget, max_repeats, entropy)

    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm = totals.agg(F.sum(weight)).first()[0] or 1.0
    quotas = totals.select("of", "tokens", (weight / norm * budget).alias("quota"), F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))

    # Token sums of blocks, and where each block starts in each pass over its source.
    dealt = sizes.join(quotas, "of").withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks"))
    last_pass = F.greatest(F.ceil(F.col("quota") / F.col("tokens") - 1e-9) - 1, F.lit(0))
    blocks = dealt.groupBy("of", "block", "tokens", "quota").agg(F.sum("n_tokens").alias("in_block"))
    blocks = blocks.withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), last_pass)))
    in_pass = Window.partitionBy("of", "repeat").orderBy(F.xxhash64(F.lit(seed), "repeat", "block"), "block")
    start = F.col("repeat") * F.col("tokens") + F.sum("in_block").over(in_pass) - F.col("in_block")
    blocks = blocks.withColumn("start", start).where(F.col("start") < F.col("quota") - 1e-6).select("of", "block", "repeat", "start")

    in_block = Window.partitionBy("of", "block", "repeat").orderBy(F.xxhash64(F.lit(seed), "repeat", "doc_id"), "doc_id")
    used = dealt.join(blocks, ["of", "block"]).withColumn("before", F.col("start") + F.sum("n_tokens").over(in_block) - F.col("n_tokens"))
    used = used.where(F.col("before") < F.col("quota") - 1e-6)
    return used.select("doc_id", F.col("of.source").alias("source"), F.col("repeat").cast("int"), "n_tokens", (F.col("before") / F.col("quota")).alias("position"))
