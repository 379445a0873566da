"""Compression of vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

Everything is computed on whole numbers, so results are exact and don't depend
on how rows are spread. Each task keeps the distinct parts of its vectors as a
trie: sorted rows, in which parts with equal first components lie together. A
walk down the trie carries the distances to all entries along, so a shared
beginning is measured once, and equal parts count with their weight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import Workspace

#: Vectors whose parts make one trie.
BLOCK_VECTORS = 100_000
#: Branches with fewer distinct parts are measured together, not walked one by one.
SMALL_BRANCH = 32
#: Below this size, squared distances of whole numbers fit 64 bits; larger ones are Python's integers.
SAFE = 2**26
#: Sums are passed on in two decimals, so that they can't overflow.
HALF = 10**25
LARGEST = 2**63 - 1


def whole(values: np.ndarray) -> np.ndarray:
    """Whole-valued floats as integers of sufficient width."""
    if not values.size or np.abs(values).max() < SAFE:
        return values.astype(np.int64)
    return np.array([int(x) for x in values.ravel()], dtype=object).reshape(values.shape)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted distinct rows: the nearest entry (of equally near ones the first) and its squared distance."""
    wide = parts.dtype == object or entries.dtype == object or max(np.abs(entries).max(initial=0), np.abs(parts).max(initial=0)) >= SAFE
    parts, entries = (parts.astype(object), entries.astype(object)) if wide else (parts, entries)
    length = parts.shape[1]
    nearest, least = np.zeros(len(parts), np.int64), np.zeros(len(parts), parts.dtype)
    nodes = [(0, len(parts), 0, np.zeros(len(entries), parts.dtype))] if len(parts) else []
    while nodes:
        begin, end, depth, distances = nodes.pop()
        if depth == length:
            nearest[begin] = np.argmin(distances)
            least[begin] = distances[nearest[begin]]
            continue
        column = parts[begin:end, depth]
        starts = np.concatenate([[0], np.flatnonzero(column[1:] != column[:-1]) + 1])
        sizes = np.diff(np.append(starts, end - begin))
        below = distances + (column[starts][:, None] - entries[:, depth]) ** 2
        large = sizes >= SMALL_BRANCH
        nodes += [(begin + s, begin + s + n, depth + 1, d) for s, n, d in zip(starts[large], sizes[large], below[large], strict=True)]
        if not large.all():
            rows = begin + np.flatnonzero(np.repeat(~large, sizes))
            total = np.repeat(below[~large], sizes[~large], axis=0)
            for i in range(depth + 1, length):
                total = total + (parts[rows, i][:, None] - entries[:, i]) ** 2
            nearest[rows] = np.argmin(total, axis=1)
            least[rows] = total[np.arange(len(rows)), nearest[rows]]
    return nearest, least


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches put together to blocks, each with its vectors as whole-valued floats."""

    def block(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        flat = pa.concat_arrays([c.flatten() for c in table.column("vector").chunks]).to_numpy(zero_copy_only=False)
        return table, np.floor(flat.reshape(table.num_rows, -1) * scale) + 0.0  # no negative zeros

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= BLOCK_VECTORS:
            yield block(held)
            held = []
    if held:
        yield block(held)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Code each vector by the nearest codebook entry of each of its parts.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Each component x counts
    as ``floor(scale * x)``. A codebook starts from the vectors with the smallest ids; in each
    round every part joins its nearest entry, and each entry moves to the mean of its parts, rounded
    down. Entries without parts stay.

    Returns per vector ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance of the
    vector to its code), ``label_error`` (the error of all vectors of its label, NULL being one of
    them) and ``codebooks_sha256``. Sums beyond a long are given as the largest long.

    Vectors that are NULL, empty or hold a NULL, NaN or infinite component take no part, nor do those
    of another length than the first one's. With fewer vectors than entries, codebooks are
    smaller. Repeated rows are coded each, and weigh as many.
    """
    work = Workspace(vectors.sparkSession, label="codes")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= 3.5e38) & ~F.isnan(x))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where((F.size("vector") > 0) & finite)
    first = [row.vector for row in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    length = len(first[0])
    rows = rows.where(F.size("vector") == length)
    cuts = list(pairwise(i * length // parts for i in range(parts + 1)))
    seeds = np.floor(np.array([v for v in first if len(v) == length]) * scale) + 0.0
    codebooks = [whole(seeds[:, a:b]) for a, b in cuts]

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in _blocks(batches, scale):
            for part, (a, b) in enumerate(cuts):
                if a == b:  # fewer components than parts
                    continue
                distinct, weights = np.unique(values[:, a:b], axis=0, return_counts=True)
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "rows": [distinct.tobytes()], "weights": [weights.astype(np.int64).tobytes()]})

    stored = work.materialize(rows.select("vector").mapInArrow(tries, "part int, rows binary, weights binary"), "tries")
    for _ in range(rounds):
        codebooks = _moved(stored, codebooks, cuts)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, values in _blocks(batches, scale):
            found, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), object)
            for part, (a, b) in enumerate(cuts):
                if b > a:
                    distinct, of = np.unique(values[:, a:b], axis=0, return_inverse=True)
                    nearest, least = nearest_entries(whole(distinct), codebooks[part])
                    found[:, part], error = nearest[of.ravel()], error + least[of.ravel()]
            texts, errors = [row.tobytes().hex() for row in found], [min(int(x), LARGEST) for x in error]
            yield from table.select(["vec_id", "label"]).append_column("code", pa.array(texts)).append_column("error", pa.array(errors, pa.int64())).combine_chunks().to_batches(max_chunksize=10_000)

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = work.materialize(rows.mapInArrow(codes, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(20,0)")), F.lit(LARGEST)).cast("long")
    # Written first, so that Spark can split the join on a label that very many vectors have.
    totals = work.materialize(coded.groupBy(F.col("label").alias("of")).agg(total.alias("label_error")), "totals")
    numbers = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def _moved(tries: DataFrame, codebooks: list[np.ndarray], cuts: list[tuple[int, int]]) -> list[np.ndarray]:
    """Codebooks after one round; only sums per entry and component leave the tasks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows, weights in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                width, out = cuts[part][1] - cuts[part][0], []
                values, weights = whole(np.frombuffer(rows).reshape(-1, width)), np.frombuffer(weights, np.int64)
                nearest, _ = nearest_entries(values, codebooks[part])
                for entry in np.unique(nearest):
                    own, n = values[nearest == entry], weights[nearest == entry]
                    # Sums of small numbers fit 64 bits for any block.
                    moments = [int(n.sum()), *(int(x) for x in (own * n[:, None]).sum(axis=0))]
                    out += [(part, int(entry), i, *map(Decimal, divmod(x, HALF))) for i, x in enumerate(moments)]
                types = [pa.int32(), pa.int32(), pa.int32(), pa.decimal128(38), pa.decimal128(38)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=["part", "entry", "i", "high", "low"])

    found = tries.mapInArrow(sums, "part int, entry int, i int, high decimal(38,0), low decimal(38,0)")
    totals = {(r.part, r.entry, r.i): int(r.high) * HALF + int(r.low) for r in found.groupBy("part", "entry", "i").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()}
    moved = []
    for part, book in enumerate(codebooks):
        rows = [[totals[part, k, i + 1] // totals[part, k, 0] for i in range(book.shape[1])] if (part, k, 0) in totals else list(row) for k, row in enumerate(book)]
        moved.append(whole(np.array(rows, dtype=float if book.dtype != object else object).reshape(book.shape)))
    return moved
