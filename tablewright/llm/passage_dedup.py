"""Removal of repeated word passages, found with full-text indexes.

A window of consecutive words is removed where a document with a smaller id
holds it too.

1. Every window has an anchor: the short word run in it with the smallest hash. Equal
   windows have equal anchors, so only anchors that several documents hold matter.
2. The text around such anchors is dealt into shards by anchor. All
   occurrences of a window meet in one shard, and no shard sees unique text.
3. Each shard indexes its different pieces in a compressed FM-index. A backward search
   for every window gives all its occurrences and the first document among them.
   Windows of anchors that occur very often, also within one document, are compared by hash instead.
4. Windows with an earlier document merge into the passages to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.fm_index import FMIndex
from tablewright.llm.words import WordCodes, texts_as_bytes, window_codes
from tablewright.session import Workspace

ANCHOR_WORDS = 5
_POSITION = np.uint64(2**20 - 1)
#: Bits that tell anchors apart. Two that agree by chance are searched in vain, and at a hundred
#: terabytes few do; fewer bits make smaller shuffles.
_ANCHOR = np.uint64(2**48 - 1)
#: Pieces per shard, about.
SHARD_PIECES = 25_000
#: An anchor with more pieces than this would fill a shard; its windows are compared by hash.
HOT_PIECES = 10_000


def window_anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the position of its anchor; and the hash at every position."""
    hashes = window_codes(codes, ANCHOR_WORDS)
    # The low bits hold the position, so a running minimum finds hash and place at once.
    at = np.arange(len(hashes), dtype=np.uint64)
    best, size, wanted = (hashes & ~_POSITION) | (at & _POSITION), 1, window - ANCHOR_WORDS + 1
    while size < wanted:
        step = min(size, wanted - size)
        best, size = np.minimum(best[:-step], best[step:]), size + step
    start = at[: len(best)]
    return (start + ((best - start) & _POSITION)).astype(np.int64), hashes & _ANCHOR


def text_pieces(codes: np.ndarray, window: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of text around shared anchors: first window, number of windows, and the anchor's hash."""
    anchors, hashes = window_anchors(codes, window)
    starts = np.flatnonzero(np.r_[True, np.diff(anchors) != 0])
    counts = np.diff(np.r_[starts, len(anchors)])
    keys = hashes[anchors[starts]]
    use = np.isin(keys, shared)
    return starts[use], counts[use], keys[use]


def earlier_windows(group: pd.DataFrame, window: int) -> pd.DataFrame:
    """Windows of a shard's pieces that a document with a smaller id holds, as one bit each."""
    width = 2 * window - ANCHOR_WORDS
    group = group.astype({"n": "int64"})
    pieces = group.groupby(["words", "n"], sort=False)["doc_id"].agg(["min", "max"]).reset_index()
    words = np.frombuffer(b"".join(pieces["words"]), np.uint32).reshape(-1, width)
    n_windows = pieces["n"].to_numpy()
    inside = np.arange(width) < (n_windows + window - 1)[:, None]
    values, symbols = np.unique(words[inside], return_inverse=True)
    sequences = np.zeros(words.shape, np.int64)
    sequences[inside] = symbols + 1
    index = FMIndex(sequences, n_windows + window - 1, len(values))
    piece, offset = np.nonzero(np.arange(width - window + 1) < n_windows[:, None])
    low, high = index.find(sequences[piece[:, None], offset[:, None] + np.arange(window)])
    # Ranges of different windows don't overlap, so each range's smallest document is found in one sweep.
    ranges, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), np.int64)
    ends[which] = high
    owners = np.r_[pieces["min"].to_numpy()[index.owner], np.iinfo(np.int64).max]
    first = np.full(words.shape[:1] + (width - window + 1,), np.iinfo(np.int64).max)
    first[piece, offset] = np.minimum.reduceat(owners, np.c_[ranges, ends].ravel())[::2][which]
    rows = group.merge(pieces.assign(piece=np.arange(len(pieces)))[["words", "n", "piece"]], on=["words", "n"])
    earlier = first[rows["piece"].to_numpy()] < rows["doc_id"].to_numpy()[:, None]
    rows["covered"] = earlier @ (1 << np.arange(earlier.shape[1]))
    return rows.loc[rows["covered"] > 0, ["doc_id", "start", "covered"]]


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every window of words that also starts in a document with a smaller doc_id.

    Needs ``doc_id`` (unique, not NULL) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``text`` (the words left, joined by single spaces),
    ``n_words`` and ``n_removed``, one row per document. Words are compared as they are. Windows are judged on the
    input, and a passage that only repeats within its own document stays. A NULL text counts as empty. ``window`` is 8 to 60.
    """
    work = Workspace(documents.sparkSession, label="passages")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sums, found = [], []
            for text in texts_as_bytes(batch.column("text")):
                words = text.split()
                sums.append(xxhash.xxh3_128_digest(b" ".join(words)))
                if len(words) >= window:
                    at, hashes = window_anchors(codes.of(words), window)
                    found.append(hashes[at[np.r_[True, np.diff(at) != 0]]].view(np.int64))  # one for each piece
                else:
                    found.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums, pa.binary()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "sum", "anchors"])

    held = work.materialize(texts.mapInArrow(anchors, "doc_id long, sum binary, anchors array<long>"), "anchors")
    # Of equal texts only the first is searched; the others are repeats as a whole.
    first = held.groupBy("sum").agg(F.min("doc_id").alias("first_id"))
    copies = work.materialize(held.select("doc_id", "sum").join(first, "sum").where("doc_id > first_id").select("doc_id"), "copies")
    rows = held.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    several = rows.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    several = work.materialize(several.select("anchor", "n"), "shared")
    usual = F.col("n") <= HOT_PIECES
    n_pieces, n_hot = several.agg(F.sum(F.when(usual, F.col("n"))), F.count_if(~usual)).first()
    shards = (n_pieces or 0) // SHARD_PIECES + 1
    every = held.select("doc_id", F.explode("anchors").alias("anchor"))

    def shared_by(anchors: DataFrame) -> DataFrame:
        """Each searched document's anchors among those given. Copies leave when the lists are short."""
        return every.join(anchors, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")).join(copies, "doc_id", "left_anti")

    wanted = shared_by(several.where(usual))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, width = WordCodes(), 2 * window - ANCHOR_WORDS
        for batch in batches:
            shared, at = np.asarray(batch.column("shared").flatten()).view(np.uint64), np.asarray(batch.column("shared").offsets) - batch.column("shared").offsets[0].as_py()
            out: list[tuple] = []
            for row, text in enumerate(texts_as_bytes(batch.column("text"))):
                own = codes.of(text.split())
                starts, counts, keys = text_pieces(own, window, shared[at[row] : at[row + 1]])
                padded = np.r_[(own >> np.uint64(32)).astype(np.uint32), np.zeros(width, np.uint32)]
                words = padded[starts[:, None] + np.arange(width)]
                words[np.arange(width) >= (counts + window - 1)[:, None]] = 0
                out.append((np.full(len(starts), row), starts, counts, keys % np.uint64(shards), words))
                if row + 1 == batch.num_rows or row % 500 == 499:
                    rows, starts, counts, keys, words = map(np.concatenate, zip(*out, strict=True))
                    ends = pa.py_buffer(np.arange(0, 4 * width * len(rows) + 1, 4 * width, dtype=np.int32))
                    binary = pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(words.tobytes())])
                    columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), pa.array(keys.astype(np.int64)), binary]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n", "shard", "words"])
                    out = []

    dealt = texts.join(wanted, "doc_id").mapInArrow(pieces, "doc_id long, start int, n int, shard long, words binary")
    covered = dealt.groupBy("shard").applyInPandas(lambda group: earlier_windows(group, window), "doc_id long, start int, covered long")
    covered = covered.select("doc_id", F.array("start").alias("starts"), F.array("covered").alias("covered"))
    if n_hot:
        hot = shared_by(several.where(~usual))
        covered = covered.union(_earlier_hot_windows(texts.join(hot, "doc_id"), window, work))
    covered = covered.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("covered")).alias("covered"))
    removed = work.materialize(covered.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True), "removed")

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, starts, bits in zip(texts_as_bytes(batch.column("text")), *(batch.column(c).to_pylist() for c in ("copy", "starts", "covered")), strict=True):
                words = text.split()
                left = words
                if copy:
                    left = [] if len(words) >= window else words
                elif starts:
                    at = (np.array(starts)[:, None] + np.arange(window))[(np.array(bits)[:, None] >> np.arange(window)) & 1 > 0]
                    change = np.bincount(at, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(at + window, minlength=len(words) + 1)[: len(words) + 1]
                    left = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
            left, n_words, n_removed = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(left, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return texts.join(removed, "doc_id", "left").mapInArrow(remaining, "doc_id long, text string, n_words long, n_removed long")


def _earlier_hot_windows(texts: DataFrame, window: int, work: Workspace) -> DataFrame:
    """What `earlier_windows` finds, for the windows of very frequent anchors.

    A document gives one row for each different window, with all its places. The
    first document of each window is a partial aggregate over 64-bit hashes, and
    Spark can split the join back, so no task has to hold a hot passage.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            for doc_id, text, shared in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch.column("text")), batch.column("shared"), strict=True):
                own = codes.of(text.split())
                at, hashes = window_anchors(own, window)
                starts = np.flatnonzero(np.isin(hashes[at], np.asarray(shared.values).view(np.uint64)))
                same = window_codes(own, window)[starts]
                different, sizes = np.unique(same, return_counts=True)
                found.append((np.full(len(sizes), doc_id), sizes, different.view(np.int64), starts[np.argsort(same)]))
                if len(found) == 500:
                    yield flush()
            yield flush()

    def flush() -> pa.RecordBatch:
        doc_ids, sizes, different, starts = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 4
        places = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(starts, pa.int32()))
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), places, pa.array(different, pa.int64())], names=["doc_id", "starts", "code"])

    found: list[tuple] = []
    rows = work.materialize(texts.mapInArrow(windows, "doc_id long, starts array<int>, code long"), "hot-windows")
    first = rows.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    return rows.join(first, "code").where("doc_id > first_id").select("doc_id", "starts", F.transform("starts", lambda _: F.lit(1).cast("long")).alias("covered"))
