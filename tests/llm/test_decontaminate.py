"""Benchmark items in single texts; all items and texts are made up."""

from __future__ import annotations

import random

from tablewright.llm.decontaminate import ItemIndex, find_contamination, item_words, matches_in


def found(text, *items):
    index = ItemIndex([(i, question.encode(), answer and answer.encode()) for i, (question, answer) in enumerate(items)])
    return {match[0] for match in matches_in(item_words(text.encode()), index)}


def prose(rng, n):
    return " ".join(f"word{rng.randrange(900)}" for _ in range(n))


def test_answers_may_be_long_or_stand_apart():
    rng = random.Random(3)
    question, long, short = prose(rng, 30), prose(rng, 600), prose(rng, 8)
    text = f"{prose(rng, 90)} {question} {long} {short}"
    assert found(text, (question, long), (question, short), (question, prose(rng, 8)), (question, None)) == {0, 1, 3}


def test_items_inside_text_without_spaces():
    chinese, thai, french = "哪一颗行星离太阳最近并且没有卫星", "ดาวเคราะห์ดวงใดอยู่ใกล้ดวงอาทิตย์มากที่สุด", "quelle planète tourne le plus vite autour du soleil"
    other = "今天的天气很好我们去公园散步吧"
    items = [(chinese, None), (thai, None), (french, None), (other, None)]
    assert found(f"老师问大家{chinese}然后等待回答。", *items) == {0}
    assert found(f"ครูถามว่า{thai}และรอคำตอบ", *items) == {1}
    assert found("«" + french.replace(" ", "\u00a0") + "»", *items) == {2}


def test_words_end_at_any_space_or_punctuation():
    assert item_words("L’été\u2003«Noël»—x😀y\u3000東京、OK 한국어 हिन्दी".encode()) == [w.encode() for w in "l été noël x y 東 京 ok 한국어 हिन्दी".split()]


def test_short_items_need_their_whole_text(spark):
    items = [(1, "Who is the president of France?", None), (2, "whale", None), (3, "What is the capital of Peru", "Lima"), (1, "Who is the president of France?", None), (1, "Who is the president of France?", "Nobody")]
    docs = [
        (1, "Who is the president of the chess club?"), (2, "He asked: who is the president of France, and left."), (3, "The whale swam."), (4, "Whale!"),
        (5, "What is the capital of Peru? It is Lima."), (6, "What is the capital of Peru? Nobody knew."), (7, "the president of France is who"),
    ]
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (4, 2), (5, 3)}
