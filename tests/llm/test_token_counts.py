from __future__ import annotations

import os

import pytest

from tablewright.llm import token_counts
from tablewright.llm.token_counts import count_tokens, tokenizer_file

TEXTS = [
    "", " ", "It's 12,345 o'clock\n\nnow…", "a b c\x1cd\te\r\nf", "é ́x ΣΑΣ Σ", "<|endoftext|>x <|startoftext|> y<|endoftext|>",
    "日本語のテキスト。 мир 🙂🙂 ​!", "  two  spaces   three\n\n\n", "word " * 3000, "x" * 20_000, "İstanbul ǅ ﬁ",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_add_up_to_whole_texts(spark, monkeypatch, name):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "BATCH_CHARS", 100)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in count_tokens(rows, tokenizer_file(name), limit=2000).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].n_tokens == len(tokenizer.encode(text, add_special_tokens=False)), text[:40]
        assert got[i].n_bytes == len(text.encode())
        assert got[i].over_limit == (got[i].n_tokens > 2000)
    assert (got[99].n_tokens, got[99].n_bytes, got[99].over_limit) == (0, 0, False)
    assert count_tokens(rows.limit(0), tokenizer_file(name)).count() == 0
