"""Dense surrogate ids and row multiplicities, computed without a single-task step.

``assign_ids`` numbers rows 1..N. The ids do not depend on how the input is
partitioned: rows are dealt to hash buckets of bounded size, numbered inside each
bucket in a total order, and shifted by the bucket's offset. Bucket sizes are a
bounded summary (at most ``MAX_BUCKETS`` rows) collected to the driver to build
the offsets. Every row is shuffled once. Only a bucket that copies of one row have made
large is counted per distinct row before it is shuffled, and expanded back by many tasks.

``expand_counts`` turns a count column back into that many rows in chunks, so a
group of a billion copies is generated by many tasks, never as one array.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import shared_dir

# Rows per bucket aimed at when numbering; a bucket is sorted by one task. The
# bucket sizes (at most MAX_BUCKETS small rows) are the only data collected.
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 1 << 20
# Enough buckets to keep every core busy on small tables; a constant, so the
# ids never depend on the cluster's size or settings.
MIN_BUCKETS = 256
# Copies generated per chunk when a count is expanded back into rows.
CHUNK = 1_000_000
# A dimension this small is numbered by one task; larger ones use a range sort.
SMALL_DIMENSION = 200_000


def expand_counts(
    df: DataFrame,
    count_col: str,
    out_col: str,
    first: Column | int = 0,
    spread_by: Sequence[str] | None = None,
    chunk: int = CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from ``first`` in ``out_col``.

    Copies are generated in chunks of at most ``chunk``. With ``spread_by`` the
    chunk descriptors are hash-partitioned on those columns plus the chunk
    number first, so one row with a huge count is expanded by many tasks.
    """
    first_col = first if isinstance(first, Column) else F.lit(first)
    count = F.col(count_col)
    with_first = df.withColumn("_first", first_col.cast("long"))
    chunks = with_first.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(count / F.lit(chunk)).cast("long") - 1)),
    )
    if spread_by is not None:
        # With a stated number of partitions Spark doesn't merge them again, small as the descriptors are.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(parts, *[F.col(c) for c in spread_by], F.col("_chunk"))
    lo = F.col("_chunk") * F.lit(chunk)
    hi = F.least(count, lo + F.lit(chunk)) - 1
    out = chunks.withColumn(out_col, F.explode(F.sequence(F.col("_first") + lo, F.col("_first") + hi)))
    return out.drop("_first", "_chunk")


def expand_groups(
    df: DataFrame, count_col: str, out_col: str, keys: Sequence[str], first: Column | int = 0, chunk: int = CHUNK
) -> DataFrame:
    """:func:`expand_counts` for groups of any size: one larger than a chunk is expanded by many tasks.

    ``keys`` identify a row of ``df``. Smaller groups expand where they are,
    without a shuffle.
    """
    cold = expand_counts(df.where(F.col(count_col) <= chunk), count_col, out_col, first, chunk=chunk)
    hot = expand_counts(df.where(F.col(count_col) > chunk), count_col, out_col, first, spread_by=keys, chunk=chunk)
    return cold.unionByName(hot)


def _bucket_count(rows: int, rows_per_bucket: int) -> int:
    return max(min(MIN_BUCKETS, rows), min(MAX_BUCKETS, math.ceil(rows / rows_per_bucket)))


def bucket_sizes(keyed: DataFrame, bucket: str = "_bucket") -> dict[int, int]:
    """Rows per bucket: a one-column partial count, at most as many rows as there are buckets."""
    return {row[0]: row[1] for row in keyed.groupBy(bucket).count().collect()}


def _split_buckets(keyed: DataFrame, cols: Sequence[str], sizes: dict[int, int], buckets: int, rows_per_bucket: int) -> DataFrame:
    """Deal the rows of buckets over twice the wanted size to several buckets each, by all columns."""
    large = [(bucket, math.ceil(size / rows_per_bucket)) for bucket, size in sizes.items() if size > 2 * rows_per_bucket]
    pieces = keyed.sparkSession.createDataFrame(large, "_large long, _pieces long")
    joined = keyed.join(F.broadcast(pieces), F.col("_bucket") == F.col("_large"), "left")
    piece = F.when(F.col("_pieces").isNotNull(), F.pmod(F.xxhash64(*cols), F.col("_pieces"))).otherwise(0)
    return joined.withColumn("_bucket", F.col("_bucket") + piece * buckets).drop("_large", "_pieces")


def assign_ids(
    df: DataFrame,
    name: str = "id",
    start: int = 0,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    chunk: int = CHUNK,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` holding ``start+1 .. start+N`` once each, independent of partitioning.

    The new column comes first. Identical rows are interchangeable, so which of
    them gets which id does not change the result.

    Rows that agree in the columns ``together`` get neighbouring ids and lie in one file, or in a few if they are
    many. Stored so, they take less space, and later counts per key shuffle little.
    """
    spark = df.sparkSession
    cols = df.columns
    if name in cols:
        raise ValueError(f"column {name!r} already exists")
    rows = df.count()
    if rows == 0:
        return df.select(F.lit(None).cast("long").alias(name), *cols).limit(0)
    # -0.0 becomes 0.0, as the two are equal and sort alike.
    df = df.withColumns({c: F.col(c) + F.lit(0).cast(kind) for c, kind in df.dtypes if kind in ("float", "double")})
    buckets = _bucket_count(rows, rows_per_bucket)
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*(together or cols)), F.lit(buckets)))
    sizes = bucket_sizes(keyed)
    if together and max(sizes.values()) > 2 * rows_per_bucket:
        keyed = _split_buckets(keyed, cols, sizes, buckets, rows_per_bucket)
        sizes = bucket_sizes(keyed)

    tasks = math.ceil(rows / rows_per_bucket)
    if tasks > 8:
        # A stated number, as Spark would merge partitions by their compressed size, which says little of the memory that sorting takes.
        keyed = keyed.repartition(tasks, "_bucket")

    offsets, running = [], start
    for bucket, size in sorted(sizes.items()):
        offsets.append((bucket, running))
        running += size
    offset_df = F.broadcast(spark.createDataFrame(offsets, "_bucket long, _offset long"))
    order = [F.col(c).asc_nulls_first() for c in cols]
    within = Window.partitionBy("_bucket").orderBy(*order)
    # Different rows spread evenly, so a bucket far above the wanted size holds many copies of a row.
    copied = [(bucket,) for bucket, size in sizes.items() if size > 4 * rows_per_bucket]

    def of(many: bool) -> DataFrame:
        if not copied:
            return keyed
        chosen = spark.createDataFrame(copied, "_bucket long")
        return keyed.join(F.broadcast(chosen), "_bucket", "left_semi" if many else "left_anti")

    numbered = of(False).withColumn("_at", F.row_number().over(within)).join(offset_df, "_bucket")
    numbered = numbered.select((F.col("_offset") + F.col("_at")).alias(name), *cols)
    if not copied:
        return numbered
    grouped = of(True).groupBy("_bucket", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    running_total = F.sum("_copies").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended = grouped.withColumn("_end", running_total).join(offset_df, "_bucket")
    first = F.col("_offset") + F.col("_end") - F.col("_copies") + 1
    return numbered.unionByName(expand_groups(ended, "_copies", name, ["_bucket", *cols], first, chunk).select(F.col(name), *cols))


def rank_ids(df: DataFrame, order: Sequence[Column], name: str = "id", small: int = SMALL_DIMENSION) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (which must be a total order of the rows).

    Meant for dimension-sized inputs. Up to ``small`` rows are numbered by one
    window task; a larger input is range-sorted across the cluster, stored
    with ``checkpoint`` so its partitions are fixed, and numbered by adding each
    partition's offset (one count per partition) to the row's position.
    """
    rows = df.count()
    if rows <= small:
        return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)
    cols = df.columns
    shared_dir(df.sparkSession)  # checkpoints go to the session's shared folder
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    tagged = sorted_df.withColumn("_pos", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_pos"), 33)
    counts = tagged.groupBy(part.alias("_part")).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["count"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offset_df), "_part")
        .select((F.col("_offset") + local + 1).cast("int").alias(name), *cols)
    )
