from __future__ import annotations

import random

import pytest

from tablewright.llm import near_dedup
from tablewright.llm.near_dedup import near_duplicate_groups


def brute_force(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {d: new if g == old else g for d, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [3000, 25])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO ", 5: "one", 6: "Émile É", 7: "émile É"}
    for family in range(6):
        base = [rng.choice(words) for _ in range(150)]
        for _ in range(25):
            copy = base.copy()
            for _ in range(rng.randrange(0, 9)):
                copy[rng.randrange(150)] = rng.choice(words)
            texts[len(texts) + 10] = " ".join(copy)
    texts[1000] = texts[1001] = "very long " + " ".join(rng.choice(words) for _ in range(60_000))
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(rows, shingle_words=4).collect()}
    assert got == brute_force(texts, 4)
    assert near_duplicate_groups(rows.limit(0)).count() == 0
