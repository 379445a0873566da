"""Exact search for the highest inner products, with cover trees over queries and data.

Vectors are dealt into blocks of bounded size. For each pair of a query block
and a data block, both are indexed as cover trees: nested balls whose radius
halves from level to level. The search walks both trees at once. Two balls with
centres p and q and radii r and s hold no inner product above
``p.q + r|q| + s|p| + rs``; if that is below the worst kth score of the queries
in the ball, the whole pair of subtrees is skipped. The best of all blocks are
then merged per query.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors per block, at most about; a task holds one block of queries and one of data.
QUERY_BLOCK, DATA_BLOCK = 2_000, 20_000
#: Balls with at most so many vectors are compared directly.
LEAF = 64


@dataclass
class Ball:
    """A node of a cover tree: rows of the vector table within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Ball:
    """Cover rows by balls of half the radius, centred on members at least that far apart, and so on."""
    centre = vectors[rows[0]]
    distance = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
    ball = Ball(rows, centre, float(distance.max()), float(np.sqrt(centre @ centre)))
    if len(rows) <= leaf or ball.radius == 0:
        return ball
    nearest, owner, centres = distance, np.zeros(len(rows), int), 1
    while nearest.max() > ball.radius / 2 and centres < len(rows):
        far = int(nearest.argmax())
        to_far = np.sqrt(((vectors[rows] - vectors[rows[far]]) ** 2).sum(1))
        owner[to_far < nearest] = centres
        owner[far] = centres
        nearest = np.minimum(nearest, to_far)
        centres += 1
        if centres > len(rows) // (leaf // 2) + 2:  # evenly spread vectors: no smaller balls to find here
            break
    for i in range(centres):
        inside = np.flatnonzero(owner == i)
        if len(inside):
            inside = inside[np.argsort(nearest[inside], kind="stable")]  # the centre comes first
            ball.children.append(cover_tree(vectors, rows[inside], leaf) if len(inside) < len(rows) else Ball(rows, centre, ball.radius, ball.norm))
    return ball


def best_inner_products(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k highest integer inner products with rows of `data` other than itself.

    Both tables hold whole numbers; `data_ids` ascend, and ties go to the smaller id.
    """
    largest = np.sqrt((queries.astype(float) ** 2).sum(1).max() * (data.astype(float) ** 2).sum(1).max())
    whole = np.float64 if largest < 2**52 else np.longdouble  # the type that holds every product exactly
    q, d = queries.astype(whole), data.astype(whole)
    q_float, d_float = queries.astype(float), data.astype(float)
    scores, found = np.full((len(q), k), -np.inf, whole), np.full((len(q), k), len(d))

    def bound(a: Ball, b: Ball) -> float:
        value = float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return value + 1e-9 * (abs(value) + a.norm * b.norm) + 1

    def compare(a: Ball, b: Ball) -> None:
        new = np.where(data_ids[b.rows] == query_ids[a.rows][:, None], -np.inf, q[a.rows] @ d[b.rows].T)
        both = np.concatenate([scores[a.rows], new], 1)
        rows = np.concatenate([found[a.rows], np.broadcast_to(b.rows, new.shape)], 1)
        order = np.lexsort((rows, -both), axis=1)[:, :k]
        scores[a.rows], found[a.rows] = np.take_along_axis(both, order, 1), np.take_along_axis(rows, order, 1)

    top = cover_tree(q_float, np.arange(len(q))), cover_tree(d_float, np.arange(len(d)))
    waiting, number = [(-bound(*top), 0, *top)], 0
    while waiting:
        negative, _, a, b = heapq.heappop(waiting)
        if -negative < scores[a.rows, k - 1].min():
            continue
        if not a.children and not b.children:
            compare(a, b)
            continue
        split_a = bool(a.children) and (not b.children or a.radius > b.radius)
        for pair in [(x, b) for x in a.children] if split_a else [(a, y) for y in b.children]:
            number += 1
            heapq.heappush(waiting, (-bound(*pair), number, *pair))
    row, rank = np.nonzero(scores > -np.inf)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": data_ids[found[row, rank]], "score": scores[row, rank].astype(np.int64)})


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Find each query vector's k highest inner products with all other vectors, exactly.

    Needs ``vec_id`` (unique, not NULL) and ``embedding``; other columns are ignored. Components count as
    ``floor(scale * x)``. ``is_query`` selects the query rows. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id, and a query with fewer than k other vectors gets them all.
    Vectors that are NULL or empty or hold a NULL, NaN or infinite component take no part;
    vectors of different lengths don't meet.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.coalesce(valid, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), whole.alias("v"), F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    n_data, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    data_blocks, query_blocks = -(-n_data // DATA_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return side.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long").alias(own), every.alias(other))

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        data = data.sort_values("vec_id")
        return best_inner_products(np.stack(queries["v"]), queries["vec_id"].to_numpy(), np.stack(data["v"]), data["vec_id"].to_numpy(), k)

    keys = ["length", "query_block", "data_block"]
    queries = dealt(rows.where("is_query"), "query_block", query_blocks, "data_block", data_blocks).groupBy(*keys)
    data = dealt(rows, "data_block", data_blocks, "query_block", query_blocks).groupBy(*keys)
    best = queries.cogroup(data).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
