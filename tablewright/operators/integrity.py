"""Key and type checks that return their violations; an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_all


def primary_key_violations(df: DataFrame, keys: Sequence[str], count: str = "n") -> DataFrame:
    """Distinct keys held by more than one row or with a NULL part, with their row count."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count))
        .where((F.col(count) > 1) | any_null)
    )


def repeated_id_violations(tables: Mapping[str, DataFrame], column: str = "id") -> DataFrame:
    """Whole-number ids that repeat or are NULL, by ``table_name``, with their row count.

    Says the same as :func:`primary_key_violations`, without a shuffle of ids: each task
    marks the ids it sees as bits, 64 to a number, and only these numbers travel. A
    stretch of ids with fewer bits than rows holds a fault, and only such stretches are looked
    at id by id. Ids that lie together, as dense ones do, make few stretches. Numbers are
    combined as rows are read; Spark's bitmap functions would sort all rows of a task first.
    """
    stretch = F.shiftright(F.col(column), 6)
    ids = union_all([df.select(F.lit(name).alias("table_name"), F.col(column).cast("long").alias(column)) for name, df in tables.items()])
    position = F.col(column).bitwiseAND(F.lit(63)).cast("int")
    bits = F.coalesce(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position))), F.lit(0))
    marked = ids.groupBy("table_name", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("rows"), bits.alias("bits")).where("rows != bits")
    if marked.isEmpty():
        return ids.withColumn("n", F.lit(0).cast("long")).limit(0)
    faulty = marked.select(F.col("table_name").alias("_table"), F.col("stretch").alias("_stretch"))
    same = (F.col("table_name") == F.col("_table")) & stretch.eqNullSafe(F.col("_stretch"))
    return primary_key_violations(ids.join(faulty, same, "left_semi"), ["table_name", column])


def _without_parent(counted: DataFrame, parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counted references that no parent has.

    An outer join, because Spark moves an anti-join below the count, where it
    would meet every child row and repeat the parent's scans for each child.
    """
    known = parents.withColumn("_known", F.lit(True))
    return counted.join(known, list(keys), "left").where(F.col("_known").isNull()).drop("_known")


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, on: Sequence[str] | Mapping[str, str], count: str = "n"
) -> DataFrame:
    """Distinct child references with no NULL part that match no parent key, with their row count.

    ``on`` lists shared column names, or maps child columns to parent columns.
    The child is counted per reference first, so the join sees distinct
    values only; a hot reference costs one row.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {c: c for c in on}
    child_cols = list(pairs)
    counted = child.dropna(subset=child_cols).groupBy(*child_cols).agg(F.count(F.lit(1)).alias(count))
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in pairs.items()]).dropna().distinct()
    return _without_parent(counted, parent_keys, child_cols)


def shared_key_violations(children: Mapping[str, DataFrame], parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`foreign_key_violations` of several children of one parent, by ``child_table``.

    The children are counted together and the parent's keys are built once.
    """
    references = union_all([df.select(F.lit(name).alias("child_table"), *keys) for name, df in children.items()])
    counted = references.dropna(subset=list(keys)).groupBy("child_table", *keys).agg(F.count(F.lit(1)).alias("n"))
    return _without_parent(counted, parent.select(*keys).dropna().distinct(), keys).select("child_table", *keys, "n")


def lookup_id_violations(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Child values without a parent row, for many single-column keys in one pass.

    ``references`` lists (child, column, parent, parent column). Every child is
    read once, however many references it has: they are stacked as rows of
    (reference, value as text), counted together and matched with the stacked
    parent ids by one join. Returns ``child``, ``column``, ``parent``,
    ``value`` and ``n``; NULL references are exempt.
    """
    children, parents = [], []
    for child in dict.fromkeys(r[0] for r in references):
        stacked = [
            F.struct(F.lit(child).alias("child"), F.lit(c).alias("column"), F.lit(p).alias("parent"), F.lit(k).alias("key"), F.col(c).cast("string").alias("value"))
            for name, c, p, k in references
            if name == child
        ]
        children.append(tables[child].select(F.inline(F.array(*stacked))))
    for parent, key in dict.fromkeys((r[2], r[3]) for r in references):
        parents.append(tables[parent].select(F.lit(parent).alias("parent"), F.lit(key).alias("key"), F.col(key).cast("string").alias("value")))
    counted = (
        union_all(children)
        .where(F.col("value").isNotNull())
        .groupBy("child", "column", "parent", "key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    found = _without_parent(counted, union_all(parents), ["parent", "key", "value"])
    return found.select("child", "column", "parent", "value", "n")


def type_violations(
    df: DataFrame,
    widths: Mapping[str, int],
    parsers: Mapping[str, tuple[Column, Column]],
    entity: str,
) -> DataFrame:
    """Values too wide for their column, and values their parser cannot convert.

    ``parsers`` maps a column to ``(parsed, exempt)``: a value is unparseable
    when it is non-NULL, not exempt, and ``parsed`` is NULL. One row per
    (column, value, problem) with the number of rows carrying it; the checks
    run in one pass and the failures are exploded before a partial aggregate.
    """
    problems, flagged = [], []
    for c, w in widths.items():
        bad = F.length(F.col(c)) > F.lit(w)
        flagged.append(bad)
        problems.append(
            F.when(
                bad,
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"), F.lit("too_wide").alias("problem")),
            )
        )
    for c, (parsed, exempt) in parsers.items():
        bad = F.col(c).isNotNull() & ~F.coalesce(exempt, F.lit(False)) & parsed.isNull()
        flagged.append(bad)
        problems.append(
            F.when(
                bad,
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"), F.lit("unparseable").alias("problem")),
            )
        )
    # Only rows with at least one problem build the array of problems.
    any_bad = F.lit(False)
    for bad in flagged:
        any_bad = any_bad | F.coalesce(bad, F.lit(False))
    found = df.where(any_bad).select(F.explode(F.filter(F.array(*problems), lambda x: x.isNotNull())).alias("p"))
    return (
        found.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.bad_value").alias("bad_value"), F.col("p.problem").alias("problem"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(entity).alias("entity"), "column_name", "bad_value", "problem", "n")
    )
