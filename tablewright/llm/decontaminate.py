"""Benchmark decontamination: find test items inside training documents.

Test items form an inverted index with BM25 impacts. Documents are read in
overlapping passages, and every passage is a query. Block-max WAND skips most of
the work: a passage is dropped if its terms' highest impacts can't reach the
threshold, and a block of items if their highest impacts in that block can't.
Items that do reach it are checked for a real overlap of question and answer.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import texts_as_bytes

#: Words per step; a passage is two steps, so any run of so many words lies whole in one passage.
STEP = 64
#: Items in one index; more items are searched in further passes over the documents.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 16
#: Share of an item's own BM25 score that a passage must reach, and share of its shingles that must recur.
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.5
SHINGLE = 5
#: Items of fewer words must be there in full, as half of a short question is everyday language.
SHORT_ITEM = 13
_K1, _B = 1.2, 0.75
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Spaces, punctuation and symbols beyond ASCII, and the zero-width space; pictographs are apart, as they make a set slow.
_SEPARATORS = re.compile("[%s\u200b]+" % "".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "ZPS" or c == "\x85"))
_PICTOGRAPHS = re.compile("[\U0001f000-\U0001faff]+")
#: First UTF-8 bytes of pictographs and of scripts without spaces; most other texts have none.
_RARE_BYTES = re.compile(rb"[\xe0\xe1\xe3-\xf4]")
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Tai scripts, Javanese, kana, Bopomofo and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3021-\u312f\u31a0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff]"
)


def item_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words (A-Z only; Spark lowers other letters before), without spaces, punctuation and symbols.

    In scripts that put no spaces between words, each character is a word.
    """
    if text and not text.isascii():
        spaced = _SEPARATORS.sub(" ", text.decode())
        if _RARE_BYTES.search(text):
            spaced = _UNSPACED.sub(r" \g<0> ", _PICTOGRAPHS.sub(" ", spaced))
        text = spaced.encode()
    return text.translate(_WORD_BYTES).split() if text else []


def shingles(words: list[bytes]) -> set[tuple]:
    size = min(SHINGLE, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


class ItemIndex:
    """Inverted index of item parts of up to STEP words, with impacts relative to each part's own score."""

    def __init__(self, items: list[tuple[int, bytes | None, bytes | None]]):
        self.parts: list[tuple[int, set[tuple], set[tuple], int]] = []
        counts: list[Counter] = []
        for item_id, question, answer in items:
            words, answer_words = item_words(question), item_words(answer)
            for start in range(0, len(words), STEP):
                part = words[max(0, min(start, len(words) - STEP)) : start + STEP]  # the last part is full as well
                if part:
                    self.parts.append((item_id, shingles(part), shingles(answer_words), len(words) + len(answer_words)))
                    counts.append(Counter(part))
        lists = defaultdict(list)
        for number, own in enumerate(counts):
            for word, n in own.items():
                lists[word].append((number, n))
        lengths = np.array([sum(own.values()) for own in counts], float)
        average = lengths.mean() if len(lengths) else 1.0
        self.terms = {word: i for i, word in enumerate(lists)}
        self.ends = np.cumsum([0, *map(len, lists.values())])
        postings = np.array([p for own in lists.values() for p in own], float).reshape(-1, 2)
        self.part = postings[:, 0].astype(int)
        frequency = np.repeat(np.diff(self.ends), np.diff(self.ends))
        rarity = np.log1p((len(counts) - frequency + 0.5) / (frequency + 0.5))
        self.impact = rarity * postings[:, 1] * (_K1 + 1) / (postings[:, 1] + _K1 * (1 - _B + _B * lengths[self.part] / average))
        self.impact /= np.maximum(np.bincount(self.part, self.impact, len(counts))[self.part], 1e-9)
        # Postings ascend by part, so a term's postings in one block are neighbours.
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.ends))
        firsts = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(self.part // BLOCK_ITEMS) != 0)]) if len(term) else np.zeros(0, int)
        self.block, self.block_max = self.part[firsts] // BLOCK_ITEMS, np.maximum.reduceat(self.impact, firsts) if len(term) else np.zeros(0)
        self.block_ends = np.searchsorted(firsts, self.ends)
        self.highest = np.maximum.reduceat(self.impact, self.ends[:-1]) if len(term) else np.zeros(0)

    def search(self, terms: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """Parts that the query terms (distinct) score at least `least`."""
        if self.highest[terms].sum() < least:
            return
        at = _spans(self.block_ends, terms)
        alive = np.bincount(self.block[at], self.block_max[at]) >= least
        if alive.any():
            at = _spans(self.ends, terms)
            at = at[alive[self.part[at] // BLOCK_ITEMS]]
            scores = np.bincount(self.part[at], self.impact[at])
            for part in np.flatnonzero(scores >= least):
                yield int(part), float(scores[part])


def _spans(ends: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Positions of the terms' lists, one after another."""
    starts, sizes = ends[terms], ends[terms + 1] - ends[terms]
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Documents need ``doc_id`` and ``text``; items need ``item_id`` and ``text``
    (the question) and may have ``answer``. Other columns are ignored. Returns ``doc_id``, ``item_id``, ``score`` (0 to 1, share
    of the item's BM25 score), ``question_overlap`` and ``answer_overlap``
    (shares of five-word shingles found: the question's in one passage, the answer's
    anywhere in the document, as it may be long or stand apart; NULL without an answer).
    Both overlaps must reach one half. Items of fewer than 13 words, answer included, must be there in full, and those of fewer than
    five match only a text of nothing else: a word or two prove no leak. Long items are found by any of their parts. NULL
    and empty texts match nothing. Case is ignored. Items with equal ids count as one item.
    """
    answer = F.lower(F.col("answer").cast("string")) if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select(F.col("item_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"), answer.alias("answer")).where("text is not null and item_id is not null")
    passes = -(-items.count() // INDEX_ITEMS) or 1
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()  # about INDEX_ITEMS rows
        part = _search_documents(documents, [(r.item_id, r.text.encode(), r.answer.encode() if r.answer else None) for r in sorted(rows, key=lambda r: (r.item_id, r.text, r.answer or ""))])
        found = part if found is None else found.union(part)
    best = F.max(F.struct("question_overlap", "score", "answer_overlap"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.score", "best.question_overlap", "best.answer_overlap")


def _search_documents(documents: DataFrame, items: list[tuple]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text")), strict=True):
                out += [(doc_id, *match) for match in matches_in(item_words(text), index)]
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    rows = documents.select(F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    return rows.mapInArrow(search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def _runs(words: list[bytes], size: int) -> set[tuple]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def matches_in(words: list[bytes], index: ItemIndex) -> Iterator[tuple[int, float, float, float | None]]:
    """Items whose question is in one of the text's overlapping passages, and whose answer is in the text."""
    whole: dict[int, set[tuple]] = {}
    terms = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
    for start in range(0, max(len(words) - STEP, 1), STEP):
        own = np.unique(terms[start : start + 2 * STEP])
        own = own[own >= 0]
        if not len(own):
            continue
        near = None
        for part, score in index.search(own, LEAST_SCORE):
            passage = words[start : start + 2 * STEP]
            near = near or {size: _runs(passage, size) for size in range(1, SHINGLE + 1)}
            item_id, question, answer, n_words = index.parts[part]
            least = LEAST_OVERLAP if n_words >= SHORT_ITEM else 1
            if n_words < SHINGLE and len(words) > n_words:
                continue
            asked, answered = sum(s in near[len(s)] for s in question) / len(question), None
            if asked >= least and answer:
                size = len(next(iter(answer)))
                if size not in whole:
                    whole[size] = _runs(words, size)
                answered = len(answer & whole[size]) / len(answer)
            if asked >= least and (answered is None or answered >= least):
                yield item_id, min(score, 1.0), asked, answered
