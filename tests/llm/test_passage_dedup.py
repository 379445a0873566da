from __future__ import annotations

import random

import pytest

from tablewright.llm import passage_dedup
from tablewright.llm.passage_dedup import remove_repeated_passages


def brute_force(texts: dict[int, str | None], size: int) -> dict[int, str]:
    words = {i: (text or "").encode().split() for i, text in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words, reverse=True):
        for j in range(len(words[i]) - size + 1):
            first[tuple(words[i][j : j + size])] = i
    left = {}
    for i, own in words.items():
        gone = {k for j in range(len(own) - size + 1) if first[tuple(own[j : j + size])] < i for k in range(j, j + size)}
        left[i] = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
    return left


@pytest.mark.parametrize("hot", [10_000, 5])
def test_matches_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(passage_dedup, "SHARD_PIECES", 50)
    monkeypatch.setattr(passage_dedup, "HOT_PIECES", hot)
    rng = random.Random(3)
    common = [f"w{i}" for i in range(40)] + ["é", "É", "x"]
    passages = [[rng.choice(common) for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "same word " * 30, 4: "same word " * 9, 5: "same  word\n" * 30}
    for i in range(10, 130):
        words = [rng.choice(common) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts[i] = " ".join(words)
    texts[500], texts[501] = texts[40], "a very long one " + " ".join(f"u{i}" for i in range(50_000)) + " " + " ".join(passages[3])
    rows = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, n_words string")
    got = remove_repeated_passages(rows).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(texts, 13)
    assert all(r.n_words - r.n_removed == len(r.text.encode().split()) for r in got)
    assert remove_repeated_passages(rows.limit(0)).count() == 0
