"""Removal of passages that repeat across documents, found as windows of consecutive lines.

Every window of three consecutive lines is hashed. Where a window occurs more
than once in the corpus, all occurrences but the first are removed; overlapping
windows merge into one removed passage. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import free_name
from tablewright.session import Workspace

#: The line ends that text follows; blank lines belong to the line before them.
_LINE_END = r"\n(?=[^\S\n]*\S)"


def split_lines(text: Column) -> Column:
    """Lines with the blank lines after them; joined by line ends, they give the text back."""
    return F.split(text, _LINE_END)


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove each window of lines that occurred before, in the order of doc_id and line.

    Needs ``doc_id`` (unique, not NULL) and ``text``; all columns are returned,
    ``text`` without the removed lines, with ``n_lines`` and ``n_removed``
    (``long``; input columns of these names are replaced). Lines compare without
    white space at their ends; blank lines don't count. Texts with fewer lines
    than a window stay as they are. A NULL text stays NULL with 0 lines, an empty
    text is one line. Repeats within one document are removed as well.

    A window is told by 128 bits of hashes, so a false match is out of reach at
    any corpus size. Its first occurrence is a partial aggregate: a passage that a third of
    all documents share is no burden for one task.
    """
    documents = documents.drop("n_lines", "n_removed")
    runs, all_lines, kept = (free_name(documents.columns, name) for name in ("runs", "lines", "left"))
    windows = _windows(documents, window)
    repeated = windows.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that Spark can split the join on a passage that very many documents hold.
    repeated = Workspace(documents.sparkSession, label="lines").materialize(repeated, "repeated")
    later = windows.join(repeated, ["h1", "h2"]).where(F.struct("doc_id", "start") > F.col("first"))
    removed = later.groupBy("doc_id").agg(F.sort_array(F.collect_list("start")).alias("starts")).select("doc_id", _merged("starts", window).alias(runs))

    lines = documents.join(removed, "doc_id", "left").withColumn(all_lines, split_lines(F.col("text")))
    left = F.filter(all_lines, lambda _, i: ~F.exists(runs, lambda run: (i >= run["from"]) & (i < run["to"])))
    lines = lines.withColumn(kept, F.when(F.col(runs).isNotNull(), left))
    n_lines = F.coalesce(F.size(all_lines), F.lit(0)).cast("long")
    return lines.select(
        *[F.coalesce(F.array_join(kept, "\n"), "text").alias("text") if c == "text" else F.col(c) for c in documents.columns],
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col(kept).isNull(), 0).otherwise(F.size(all_lines) - F.size(kept)).cast("long").alias("n_removed"),
    )


def _windows(documents: DataFrame, window: int) -> DataFrame:
    """One row per window: document, index of its first line, two 64-bit hashes."""
    rows = documents.select("doc_id", F.transform(split_lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \t\r\n"))).alias("lines"))
    rows = rows.where(F.size("lines") >= window).withColumn("lines", F.transform("lines", lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("second"), line).alias("b"))))
    starts = F.explode(F.sequence(F.lit(0), F.size("lines") - window))
    rows = rows.select("doc_id", "lines", starts.alias("start"))
    hashes = [F.xxhash64(*[F.col("lines")[F.col("start") + i][part] for i in range(window)]).alias(name) for part, name in (("a", "h1"), ("b", "h2"))]
    return rows.select("doc_id", "start", *hashes)


def _merged(starts: str, window: int) -> Column:
    """Merge sorted window starts into runs of covered lines, `from` included and `to` not."""
    begins = F.filter(starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + window))
    ends = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > s + window))
    return F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("from"), (e + window).alias("to")))
