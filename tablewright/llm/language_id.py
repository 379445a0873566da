"""Language identification by word frequencies, with character n-grams for unseen words.

A word that the training texts hold counts with its log frequency in each
language. An unseen word falls back to its longest character n-grams that are
known in some language, from four characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
#: Word scores remembered per task; beyond that the memory starts afresh.
_REMEMBERED = 500_000
#: A text's evidence counts as that of so many words at most, so that scores stay graded.
_FULL_EVIDENCE = 30
_SMOOTHING = 0.5


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marks at its ends; single characters go without marks."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: of words under size 0, of character n-grams under their length."""

    languages: list[str]
    scores: dict[int, dict[str, np.ndarray]]

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word in each language, or the mean over its longest known n-grams."""
        found = self.scores[0].get(word)
        for size in range(LONGEST_GRAM, 0, -1):
            if found is not None:
                return found
            known = [self.scores[size][g] for g in grams_of(word, size) if g in self.scores[size]]
            found = np.mean(known, axis=0) if known else None
        return found if found is not None else np.zeros(len(self.languages), np.float32)


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams per language, summed within the task."""

    def flush() -> pa.RecordBatch:
        counts: Counter = Counter()
        for (lang, word), n in words.items():
            counts[lang, 0, word] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams_of(word, size):
                    counts[lang, size, gram] += n
        langs, sizes, parts = zip(*counts, strict=True) if counts else ((), (), ())
        words.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), pa.array(parts, pa.string()), pa.array(counts.values(), pa.int64())], names=["lang", "size", "part", "n"])

    words: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words.update((lang, word) for word in words_of(text))
            if len(words) > 200_000:
                yield flush()
    yield flush()


#: Numbers that a document can draw: many more than there are documents, so that any share of them can be chosen.
_DRAWS = 2**48


def train_language_model(labelled: DataFrame, max_documents: int = 5_000, max_parts: int = 20_000, least_documents: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows in which either is NULL don't count.

    Trains on about ``max_documents`` rows, chosen by a hash of ``doc_id``, and on more of
    rare languages, so that each has about ``least_documents`` or all it has. Keeps the
    ``max_parts`` most frequent words and as many n-grams of each length per
    language. The bounds keep the model small enough to send to every task; raise them
    for many languages.
    """
    labelled = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    share = max_documents / max(1, sum(sizes.values()))
    draw, chosen = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)), F.lit(share * _DRAWS)
    rare = {lang: least_documents / n for lang, n in sizes.items() if least_documents / n > share}
    if rare:
        shares = F.create_map(*[F.lit(x) for lang, part in rare.items() for x in (lang, part * _DRAWS)])
        chosen = F.coalesce(shares[F.col("lang")], chosen)
    sample = labelled.where(draw < chosen).drop("doc_id")
    counts = sample.mapInArrow(_count_parts, "lang string, size int, part string, n long").groupBy("lang", "size", "part").agg(F.sum("n").alias("n"))
    by_count = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "part"))
    rows = counts.withColumn("r", by_count).where(F.col("r") <= max_parts).drop("r").toArrow().to_pydict()

    languages = sorted(set(rows["lang"]))
    place = {lang: i for i, lang in enumerate(languages)}
    scores: dict[int, dict[str, np.ndarray]] = {size: {} for size in range(LONGEST_GRAM + 1)}
    for lang, size, part, n in zip(rows["lang"], rows["size"], rows["part"], rows["n"], strict=True):
        scores[size].setdefault(part, np.full(len(languages), _SMOOTHING, np.float32))[place[lang]] += n
    for table in scores.values():
        total = np.sum(list(table.values()), axis=0) if table else 0
        for part, n in table.items():
            table[part] = np.log(n / total).astype(np.float32)
    return LanguageModel(languages, scores)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each text from the text alone.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the language's share of
    the probability). A text that is NULL or has no letters gives ``und`` and 0, as does
    every text if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.scores))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = LanguageModel(*shared.value), {}
        table = np.zeros((1024, len(model.languages)), np.float32)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                if not model.languages or not any(c.isalpha() for word in words for c in word):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(rows) > _REMEMBERED:
                    rows = {}
                for word in set(words).difference(rows):
                    if len(rows) == len(table):
                        table = np.concatenate([table, np.zeros_like(table)])
                    table[len(rows)] = model.score(word)
                    rows[word] = len(rows)
                mean = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].mean(0, dtype=float)
                likely = np.exp((mean - mean.max()) * min(len(words), _FULL_EVIDENCE))
                langs.append(model.languages[int(likely.argmax())])
                scores.append(float(likely.max() / likely.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
