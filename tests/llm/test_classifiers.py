"""Language identification and toxicity scores, on made-up texts."""

from __future__ import annotations

import random

from tablewright.llm.language_id import identify_languages, train_language_model
from tablewright.llm.toxicity import score_toxicity, train_toxicity_model

WORDS = {"en": "the and with that this from which other their about would there".split(), "de": "der und mit das nicht eine werden wurde einer schon über auch".split()}


def text(rng, lang, n=30):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    train = spark.createDataFrame([*rows, (900, None, "xx"), (901, "text", None)], "doc_id long, text string, lang string")
    model = train_language_model(train)
    assert model.languages == ["de", "en"]
    odd = [(1, text(rng, "de"), "en"), (2, text(rng, "en", 50_000), None), (3, "", "en"), (4, None, "en"), (5, "12 3.4 _!", "en"), (6, "Nichte werdende", "en"), (7, "日本", "en")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["de", "en", "und", "und", "und", "de"]
    assert got[7].lang_pred in model.languages and all(0 <= r.score <= 1 for r in got.values())
    nothing = train_language_model(train.limit(0))
    assert {r.lang_pred for r in identify_languages(train, nothing).collect()} == {"und"}


def test_toxicity(spark):
    rng = random.Random(2)
    bad = ["grumbler", "grumblers", "snarlface", "mudhead"]  # made-up insults
    rows, labels = [], []
    for i in range(400):
        toxic = i % 8 == 0
        rows.append((i, text(rng, "en") + (" " + " ".join(rng.sample(bad, 2)) if toxic else "")))
        labels.append((i, int(toxic)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (5000, 1), (5001, None)], "doc_id long, toxic int")
    model = train_toxicity_model(docs.where("doc_id < 300"), marks)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert {i for i, r in got.items() if r.predicted} == {i for i, toxic in labels if toxic}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 100_000 + "mudhead grumbling grumblers")], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(odd, model).orderBy("doc_id").collect()] == [0, 0, 1]
    plain = train_toxicity_model(docs, marks.limit(0))
    assert plain.weights == {} and score_toxicity(docs.limit(0), plain).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [("common", f"the house number {i} is near") for i in range(3000)] + [("rare", f"talo {i} on lähellä") for i in range(3)]
    rows += [("repeated", "sama teksti yhä uudelleen")] * 1000  # copies are drawn one by one
    numbered = [(i, *row) for i, row in enumerate(rows)]
    model = train_language_model(spark.createDataFrame(numbered, "doc_id long, lang string, text string"), max_documents=20, least_documents=10)
    assert model.languages == ["common", "rare", "repeated"] and "lähellä" in model.scores[0]
