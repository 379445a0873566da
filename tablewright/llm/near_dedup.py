"""Near-duplicate documents: MinHash bands find candidates, odd sketches and full sets decide.

Two documents are linked if the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form groups.

1. Each document becomes a MinHash signature. Its bands are hashed to bucket
   keys, and all samples are folded into an odd sketch: a bitmap in which every
   sample flips one bit. The XOR of two sketches has few bits exactly when the
   documents are very similar.
2. Documents with equal shingle sets collapse to the one with the smallest id.
3. Documents that share a bucket, directly or through others, form a cluster.
   Sets of a cluster are compared in blocks of bounded size. A sketch estimate
   far below the threshold excludes a pair; any other pair that isn't connected
   yet is decided on the full shingle sets.
4. Confirmed links give the groups.

A pair at a similarity of 0.8 misses all bands with a probability of about
7 in a million; more similar pairs miss far less often. Only links that join two
groups are ever produced, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.words import WordCodes, mix, shingle_set, texts_as_bytes
from tablewright.session import Workspace

BANDS, ROWS = 30, 5
SKETCH_BITS = 512
#: Documents, and their shingles, that make up a block of a cluster. A task holds one or two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 3000, 2_000_000
#: Shingle codes hashed at once, to keep the work in the processor's cache.
_CHUNK = 256

_SAMPLES = BANDS * ROWS
_MULTIPLIERS = (mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_OFFSETS = (mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash binary, buckets array<long>, sketch binary"


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the signature's hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), _CHUNK):
        np.minimum(best, (low[start : start + _CHUNK] * _MULTIPLIERS[:, None] + _OFFSETS[:, None]).min(1), out=best)
    return best


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band, equal for two documents only if the whole band agrees."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
    return keys.view(np.int64)


def odd_sketch(signature: np.ndarray) -> bytes:
    """Bitmap in which each MinHash sample flips the bit it hashes to."""
    samples = mix(signature.astype(np.uint64) + (np.arange(_SAMPLES, dtype=np.uint64) << np.uint64(32)))
    return np.packbits((np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def similarity_from_xor(bits: np.ndarray | float) -> np.ndarray:
    """Estimated Jaccard similarity of two documents whose sketches differ in `bits` bits."""
    share = np.minimum(np.asarray(bits, float) * 2 / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * _SAMPLES) * np.log1p(-share)


def document_signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """One row per document: shingle count, a 128-bit hash of the set, bucket keys and sketch."""
    import xxhash

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            out: list[tuple] = []
            for text in texts_as_bytes(batch.column("text")):
                found = shingle_set(codes.of((text or b"").lower().split()), shingle_words)
                if len(found):
                    signature = minhash_signature(found)
                    out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bucket_keys(signature), odd_sketch(signature)))
                else:
                    out.append((0, None, None, None))
            counts, hashes, buckets, sketches = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary()), pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "buckets", "sketch"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, _SIGNATURE_SCHEMA)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose word-shingle sets are alike.

    Needs ``doc_id`` (unique, not NULL) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of
    the group) and ``kept`` (true for that document), one row per document.
    Texts are lower-cased in A-Z; a text shorter than a shingle is one shingle. A
    NULL or blank text has no shingles and is alone in its group. An empty table
    gives an empty result.
    """
    work = Workspace(documents.sparkSession, label="near-duplicates")
    signatures = work.materialize(document_signatures(documents, shingle_words), "signatures")
    filled = signatures.where("n_shingles > 0")
    # Written first, so that Spark knows its size and can split the join of a set that very many documents share.
    shared = work.materialize(filled.groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "shared-sets")
    copies = work.materialize(filled.join(shared, "set_hash").where("doc_id > first_id").select("doc_id", "first_id"), "copies")
    different = filled.join(copies, "doc_id", "left_anti")

    clusters = connected_components(_bucket_links(different), Workspace(documents.sparkSession, work.path("clusters")))
    clusters = work.materialize(clusters.join(signatures.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node"), "members")
    links = work.materialize(_confirmed_links(documents, clusters, shingle_words, threshold), "confirmed")
    groups = connected_components(links, Workspace(documents.sparkSession, work.path("groups")))

    groups = work.materialize(groups, "grouped")
    of_first = signatures.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("node", F.coalesce("first_id", "doc_id"))
    component = F.coalesce("component", "node")
    return of_first.join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _bucket_links(signatures: DataFrame) -> DataFrame:
    """Link each document with the smallest document of every bucket it shares."""
    rows = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    return rows.join(shared, "bucket").where("doc_id > b").select(F.col("doc_id").alias("a"), "b")


def _confirmed_links(documents: DataFrame, clusters: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Links within clusters that hold on the full shingle sets, enough of them to connect each group.

    A cluster larger than a block is dealt into blocks by a hash of the id, and
    each pair of blocks is a task of its own.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS + F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))
    dealt = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "sketch", block.alias("block"), F.inline(pairs))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        codes = WordCodes()
        group = group.sort_values("doc_id")
        sets = [shingle_set(codes.of(text.encode().lower().split()), shingle_words) for text in group["text"]]
        side = group["block"].to_numpy() if group["block"].nunique() > 1 else None
        return links_within(group["doc_id"].to_numpy(), sets, list(group["sketch"]), threshold, side)

    return texts.join(dealt, "doc_id").groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def links_within(ids: np.ndarray, sets: list[np.ndarray], sketches: list[bytes], threshold: float, side: np.ndarray | None = None) -> pd.DataFrame:
    """Groups of one block, or of two blocks told apart by `side`, as links to each group's first document.

    For each document, sketches select the earlier documents that may reach the
    threshold. If one of them isn't connected yet, the intersections with all
    earlier documents are counted at once through an index from shingle to
    documents, and true links join their groups.
    """
    lengths = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(codes, kind="stable")
    owners_by_code, ends = owners[order], np.cumsum(np.bincount(codes, minlength=len(values)))
    starts = np.r_[0, ends[:-1]]
    at = np.r_[0, np.cumsum(lengths)]
    bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sets), -1)
    least_likely = threshold - 0.3  # more than six standard errors of the estimate
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        open_ = group[:i] != group[i]
        if side is not None:
            open_ &= side[:i] != side[i]
        if not open_.any():
            continue
        likely = np.flatnonzero(open_)
        likely = likely[similarity_from_xor(np.bitwise_count(bitmaps[likely] ^ bitmaps[i]).sum(1)) >= least_likely]
        if not len(likely):
            continue
        own = codes[at[i] : at[i + 1]]
        common = np.zeros(len(sets), np.int64)
        for first, end in zip(starts[own], ends[own], strict=True):
            common[owners_by_code[first:end]] += 1
        both = common[likely]
        union = lengths[likely] + lengths[i] - both
        for j in likely[both * 1000 >= union * round(threshold * 1000)]:
            if group[j] != group[i]:
                group[group == max(group[i], group[j])] = min(group[i], group[j])
    linked = group != np.arange(len(sets))
    return pd.DataFrame({"a": ids[linked], "b": ids[group[linked]]})
