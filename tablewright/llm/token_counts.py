"""Token counts of documents, for budgeting context windows and training runs.

Texts are cut at spaces and line ends that follow other characters: no token
crosses such a place, so the counts of the pieces add up to the count of the
text, however long it is. Pieces repeat a lot; each task encodes a piece once,
in batches of about equal size in bytes, and keeps only its length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text whose unseen pieces are encoded together.
BATCH_CHARS = 2_000_000
#: Piece lengths remembered per task; beyond that the memory starts afresh.
REMEMBERED_PIECES = 1_000_000
#: Pieces with the white space before them, for vocabularies in which spaces count.
_SPACED = re.compile(r"[ \n]*[^ \n]+|[ \n]+")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_splitter(tokenizer):
    """The cheapest way to cut texts that leaves this tokenizer's counts unchanged."""
    spaces_count = len(tokenizer.encode("a \n b", add_special_tokens=False)) != 2
    return _SPACED.findall if spaces_count else lambda text: text.replace("\n", " ").split(" ")


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about BATCH_CHARS characters together; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of each text under a `tokenizers` vocabulary file.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than
    ``limit``), one row per input row. No begin, end or padding tokens are added
    and nothing is truncated. A NULL or empty text has 0 bytes and 0 tokens. The
    file must exist under the same path on every executor.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split, known = piece_splitter(tokenizer), {}
        for batch in batches:
            counts: list[int] = []
            for texts in _batches([text or "" for text in batch.column("text").to_pylist()]):
                pieces = [split(text) for text in texts]
                new = list(set().union(*pieces).difference(known))
                if len(known) + len(new) > REMEMBERED_PIECES:
                    known, new = {}, list(set().union(*pieces))
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                counts += [sum(map(known.__getitem__, own)) for own in pieces]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
