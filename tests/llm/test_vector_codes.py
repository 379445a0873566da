from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tablewright.llm import vector_codes
from tablewright.llm.vector_codes import compress_vectors


def brute_force(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> list[tuple]:
    """The same codes with Python's integers, row by row."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(p: int, v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(cut(v, p), entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            groups: dict[int, list] = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(p, v)[1], []).append(cut(v, p))
            moved.append([[sum(c) // len(c) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(books[p])])
        books = moved
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [(i, label, [nearest(p, v) for p in range(parts)]) for i, v, label in kept]
    errors: dict = {}
    for _, label, best in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in best)
    return sorted((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), errors[label], digest) for i, label, best in found)


@pytest.mark.parametrize("size,small,block", [(1.0, 32, 100_000), (1.0, 2, 60), (1e5, 2, 60), (1e12, 4, 100_000)])
def test_codes_equal_brute_force(spark, monkeypatch, size, small, block):
    monkeypatch.setattr(vector_codes, "SMALL_BRANCH", small)
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    # Few distinct values, so that parts share beginnings and entries tie.
    rows = [(i, [float(np.float32(x)) * size for x in np.round(rng.normal(size=16), 1)], i % 4 or None) for i in range(3, 250)]
    rows += [(i, rows[5][1], 1) for i in range(300, 380)] + [rows[7], rows[7]]
    odd = [(0, None, 1), (1, [], 1), (2, [1.0, None] * 8, 1), (400, [math.nan] * 16, 1), (401, [math.inf] * 16, None)]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, label int, code string").repartition(3)
    want = [(*row[:2], *(min(x, 2**63 - 1) for x in row[2:4]), row[4]) for row in brute_force(rows)]
    got = sorted(map(tuple, compress_vectors(table).collect()))
    if size < 1e12:
        assert got == want
    else:  # errors beyond a long are cut, so their sums can be as well
        assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in want]


def test_few_short_and_no_vectors(spark):
    rows = [(5, [0.5, -0.25], 1), (6, [0.5, -0.25], None), (7, [0.0, 1.0], None), (8, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in compress_vectors(table, parts=2).collect()}
    assert got == {5: ("0000", 0, 0), 6: ("0000", 0, 0), 7: ("0202", 0, 0)}
    assert {r.code for r in compress_vectors(table.where("vec_id < 6")).collect()} == {"00" * 8}
    assert compress_vectors(table.limit(0)).count() == 0
