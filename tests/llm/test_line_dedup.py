from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.llm.line_dedup import remove_repeated_lines


def brute_force(texts: dict[int, str], window: int = 3) -> dict[int, str]:
    import re

    lines = {i: re.split(r"\n(?=[^\S\n]*\S)", t) for i, t in sorted(texts.items())}
    seen, kept = set(), {}
    for i, own in lines.items():
        covered = set()
        for s in range(len(own) - window + 1):
            key = tuple(x.strip() for x in own[s : s + window])
            covered |= set(range(s, s + window)) if key in seen else set()
            seen.add(key)
        kept[i] = "\n".join(x for j, x in enumerate(own) if j not in covered)
    return kept


def test_matches_brute_force(spark):
    shared = "one\ntwo \n\n  three\nfour\nfive"
    texts = {
        1: f"start\n{shared}\nend", 2: shared, 3: f"{shared}\nother\n{shared}", 4: "one\ntwo", 5: "", 6: "\n\n", 7: "a\nb\nc\na\nb\nc\na\nb\nc",
        8: f"x\ny\n{shared}\nz\none\ntwo\nthree", 9: "three\ntwo\none", 10: "b\nc\na\nq", 11: "long " * 50_000 + "\nb\nc\na\n",
    }
    rows = spark.createDataFrame([*texts.items(), (12, None)], "doc_id long, text string").withColumn("n_lines", F.lit("mine")).withColumn("first", F.lit(1))
    got = remove_repeated_lines(rows)
    assert got.columns == ["doc_id", "text", "first", "n_lines", "n_removed"]
    found = {r.doc_id: r for r in got.collect()}
    assert {i: found[i].text for i in texts} == brute_force(texts)
    assert (found[12].text, found[12].n_lines, found[12].n_removed) == (None, 0, 0)
    assert (found[2].n_lines, found[2].n_removed) == (5, 5)
    assert remove_repeated_lines(rows.limit(0)).count() == 0


def test_columns_of_any_name_come_through(spark):
    names = ["runs", "lines", "LEFT", "left_", "start", "h1"]
    rows = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc\nd")], "doc_id long, text string").withColumns({name: F.lit(name) for name in names})
    got = remove_repeated_lines(rows).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb\nc", "d"]
    assert all(r[name] == name for r in got for name in names)
