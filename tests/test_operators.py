"""Table-level edge cases of the generic operators, on small rows built here."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators import ids, profile
from tablewright.operators.dimensions import distinct_dimension, frequency_dimension, lookup_encode, seed_dimension
from tablewright.operators.duplicates import duplicate_rows, goal_report_order, keep_first, sort_report
from tablewright.operators.integrity import foreign_key_violations, lookup_id_violations, primary_key_violations, repeated_id_violations
from tablewright.operators.joins import attribute_conflict_counts, attribute_conflicts, delete_matching
from tablewright.operators.reshape import add_column, change_column, drop_columns, filter_rows, rename_columns, retype_columns, update_columns, update_where
from tablewright.plans import incremental
from tablewright.sources.staging import stage_table, union_sources


def test_union_aligns_by_position(spark):
    a = spark.createDataFrame([("u", 1)], "user_id string, n int")
    b = spark.createDataFrame([("u", 1)], "username string, count int")
    schema = StructType.fromDDL("user_id string, n long")
    out = union_sources([("main", stage_table(a, schema)), ("strava", stage_table(b, schema))])
    assert sorted(map(tuple, out.collect())) == [("u", 1, "main"), ("u", 1, "strava")]
    assert out.columns == ["user_id", "n", "data_source"]


def test_duplicate_rows_numbers_surplus(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", None, None]], "k string")
    got = sorted(map(tuple, duplicate_rows(df, ["k"]).collect()), key=str)
    assert got == sorted([("a", 2), ("a", 3), (None, 2)], key=str)


def test_duplicate_rows_chunked_expansion(spark):
    df = spark.createDataFrame([("hot",)] * 25 + [("cold",)] * 2, "k string")
    counts = df.groupBy("k").count()
    out = ids.expand_counts(counts, "count", "copy", first=1, spread_by=["k"], chunk=4)
    got = Counter((r.k, r.copy) for r in out.collect())
    assert got == Counter([("hot", i) for i in range(1, 26)] + [("cold", 1), ("cold", 2)])


def test_plan_conflicts_pairs(spark):
    rows = [("u", "x"), ("u", "x"), ("u", "y"), ("u", None), ("v", ""), ("v", "X")]
    df = spark.createDataFrame(rows, "user_id string, plan string")
    pairs = Counter(map(tuple, attribute_conflicts(df, "user_id", "plan").collect()))
    assert pairs == Counter({("u", "x", "y"): 2, ("u", "y", "x"): 2, ("v", "", "X"): 1, ("v", "X", ""): 1})
    counts = {(r.user_id, r.value_a, r.value_b): r.pairs for r in attribute_conflict_counts(df, "user_id", "plan").collect()}
    assert counts == {("u", "x", "y"): 2, ("u", "y", "x"): 2, ("v", "", "X"): 1, ("v", "X", ""): 1}


def test_plan_conflicts_ignore_case(spark):
    df = spark.createDataFrame([("u", "beelite"), ("u", "BeeLite")], "user_id string, plan string")
    assert attribute_conflicts(df, "user_id", "plan").count() == 0


def test_keep_first_keeps_whole_row(spark):
    rows = [("u", 2, "fitbit-plan", "2019-01-01"), ("u", 0, None, "2019-06-01"), ("w", 1, "p", None)]
    df = spark.createDataFrame(rows, "user_id string, feed int, plan string, created string")
    got = {r.user_id: tuple(r) for r in keep_first(df, ["user_id"], [F.col("feed"), F.col("created")]).collect()}
    assert got == {"u": ("u", 0, None, "2019-06-01"), "w": ("w", 1, "p", None)}
    latest = {r.user_id: r.feed for r in keep_first(df, ["user_id"], [F.col("feed")], latest=True).collect()}
    assert latest == {"u": 2, "w": 1}


def test_lookup_encode_ignores_case_and_keeps_rows(spark):
    dim = seed_dimension(spark, [("hustler",), ("fatloser",), ("biker",)], StructType.fromDDL("name string"))
    df = spark.createDataFrame([("biker",), ("BIKER",), ("unknown",), (None,)], "goal_type string")
    got = [r[0] for r in lookup_encode(df, "goal_type", dim, "name", "goal_type_id").collect()]
    assert sorted(got, key=str) == sorted([3, 3, None, None], key=str)
    feeds = seed_dimension(spark, [("main",), ("fitbit",), ("strava",)], StructType.fromDDL("name string"))
    src = spark.createDataFrame([("main",), ("strava",), ("fitbit",)], "data_source string")
    assert {r[0] for r in lookup_encode(src, "data_source", feeds, "name", "id", replace=False).select("data_source", "id").collect()} == {"main", "strava", "fitbit"}
    mapped = dict(map(tuple, lookup_encode(src, "data_source", feeds, "name", "id", replace=False).collect()))
    assert mapped == {"main": 1, "strava": 3, "fitbit": 2}


def test_delete_matching(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    doomed = spark.createDataFrame([(2,), (None,)], "k int")
    assert sorted((r.k for r in delete_matching(df, doomed, ["k"]).collect()), key=str) == sorted([1, None], key=str)


def test_frequency_dimension(spark):
    df = spark.createDataFrame([(v,) for v in ["c", "c", "c", "b", "b", "a", "a", None]], "v string")
    got = [tuple(r) for r in frequency_dimension(df, "v").orderBy("id").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_frequency_dimension_merges_case(spark):
    df = spark.createDataFrame([(v,) for v in ["Strava", "strava", "fitbit"]], "v string")
    got = [tuple(r) for r in frequency_dimension(df, "v").orderBy("id").collect()]
    assert got == [(1, "Strava"), (2, "fitbit")]


def test_distinct_dimension_keeps_null(spark):
    df = spark.createDataFrame([(v,) for v in ["run", None, "hike", "run"]], "v string")
    got = [tuple(r) for r in distinct_dimension(df, "v").orderBy("id").collect()]
    assert got == [(1, None), (2, "hike"), (3, "run")]


def test_rank_ids_large_path_matches_small(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    small = {r.v: r.id for r in ids.rank_ids(df, [F.col("v").asc()]).collect()}
    large = {r.v: r.id for r in ids.rank_ids(df, [F.col("v").asc()], small=10).collect()}
    assert small == large == {v: v + 1 for v in range(5000)}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_assign_ids_dense_and_partition_independent(spark, parts):
    rows = [("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", None), (None, 2.0)] * 40
    df = spark.createDataFrame(rows, "k string, x double").repartition(parts)
    out = ids.assign_ids(df, rows_per_bucket=17, chunk=7)
    got = out.collect()
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    assert Counter((r.k, r.x) for r in got) == Counter(rows)
    reference = ids.assign_ids(spark.createDataFrame(rows, "k string, x double").coalesce(1), rows_per_bucket=17, chunk=7)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, reference.collect()), key=str)


@pytest.mark.parametrize("parts", [1, 8])
def test_rows_of_one_key_get_neighbouring_ids(spark, parts):
    rows = [(f"u{i % 40}", i) for i in range(400)] + [("busy", i) for i in range(500)] + [("copy", 0)] * 300
    number = lambda n: ids.assign_ids(spark.createDataFrame(rows, "k string, x int").repartition(n), rows_per_bucket=25, chunk=70, together=["k"]).collect()
    got = number(parts)
    assert sorted(r.id for r in got) == list(range(1, len(rows) + 1))
    assert Counter((r.k, r.x) for r in got) == Counter(rows)
    assert set(map(tuple, got)) == set(map(tuple, number(3)))
    for key in ("u7", "copy"):
        own = [r.id for r in got if r.k == key]
        assert max(own) - min(own) == len(own) - 1


def test_ids_take_one_shuffle_and_no_table_of_rows(spark):
    rows = spark.range(1000).select(F.col("id").alias("x"), (F.col("id") % 7).cast("string").alias("k"))
    plan = ids.assign_ids(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Aggregate" not in plan


def test_repeats_are_counted_where_equal_rows_meet(spark, monkeypatch):
    rows = [(None, 0.0), (None, -0.0), ("a", None), ("a", 1.0), ("A", 1.0)] + [("b", 2.0)] * 200 + [(str(i), 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(4)
    plan = profile.repeat_profile(df, "t")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[k" not in plan
    for copies in (100_000, 10):
        monkeypatch.setattr(profile, "MANY_COPIES", copies)
        assert [tuple(r) for r in profile.repeat_profile(df, "t").collect()] == [("t", 255, 55)]
        assert [tuple(r) for r in profile.repeat_profile(df.limit(0), "t").collect()] == [("t", 0, 0)]


def test_assign_ids_empty_and_start(spark):
    empty = spark.createDataFrame([], "k string")
    out = ids.assign_ids(empty)
    assert out.columns == ["id", "k"] and out.count() == 0
    rows = spark.createDataFrame([("x",), ("x",), ("x",)], "k string")
    assert sorted(r.id for r in ids.assign_ids(rows, start=10).collect()) == [11, 12, 13]


def test_key_checks_find_planted_violations(spark):
    child = spark.createDataFrame([(1,), (9,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert [tuple(r) for r in foreign_key_violations(child, parent, ["k"]).collect()] == [(9, 2)]
    keyed = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "a int, b string")
    got = sorted(map(tuple, primary_key_violations(keyed, ["a", "b"]).collect()))
    assert got == [(1, "a", 2), (2, None, 1)]


def test_composite_key_null_part_exempt(spark):
    child = spark.createDataFrame([("u", "g", 1), ("u", "g", None), ("u", "g", 2)], "u string, g string, t int")
    parent = spark.createDataFrame([("u", "g", 1)], "u string, g string, t int")
    assert [tuple(r) for r in foreign_key_violations(child, parent, ["u", "g", "t"]).collect()] == [("u", "g", 2, 1)]


def test_change_and_drop_columns(spark):
    df = spark.createDataFrame([(1, "x", 2)], "a int, b string, c int")
    moved = change_column(df, "c", "c2", "long", after="a")
    assert moved.columns == ["a", "c2", "b"] and dict(moved.dtypes)["c2"] == "bigint"
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])


def test_updates_and_schema_changes(spark):
    df = spark.createDataFrame([(1, "5", "x"), (2, "?", None), (None, None, "y")], "a int, b string, c string")
    swapped = update_columns(df, {"b": F.col("c"), "c": F.col("b")})  # both read the old values
    assert [tuple(r) for r in swapped.collect()] == [(1, "x", "5"), (2, None, "?"), (None, "y", None)]
    some = update_where(df, F.col("a") > 1, {"c": F.lit("new"), "b": F.col("c")})  # an unknown condition changes nothing
    assert [tuple(r) for r in some.collect()] == [(1, "5", "x"), (2, None, "new"), (None, None, "y")]
    assert [r.b for r in retype_columns(df, {"b": "int"}).collect()] == [5, None, None]
    assert rename_columns(df, {"b": "n"}).columns == ["a", "n", "c"]
    assert [r.d for r in add_column(df, "d", F.col("a") + 1).collect()] == [2, 3, None]
    assert add_column(df, "d", dtype="date", first=True).dtypes[0] == ("d", "date")
    assert filter_rows(df, F.col("a") > 1).count() == 1
    for change in (lambda: update_columns(df, {"z": F.lit(1)}), lambda: rename_columns(df, {"z": "y"}), lambda: retype_columns(df, {"a": "int"}, on_error="ignore")):
        with pytest.raises(ValueError):
            change()


def test_csv_feed_keeps_blank_apart_from_null(spark, tmp_path):
    from pyspark.sql.types import StringType, StructField

    from tablewright.sources.raw import read_raw

    path = tmp_path / "feed.csv"
    path.write_text('a,b,c\nx,"",\n"",y,z\n')
    schema = StructType([StructField(c, StringType()) for c in "abc"])
    rows = [tuple(r) for r in read_raw(spark, str(path), schema, "csv").collect()]
    assert rows == [("x", "", None), ("", "y", "z")]


def test_reports_sort_by_key_then_row_number(spark):
    rows = [("u", "g", "2019", 5)] * 3 + [("u", "g", "2019", 7)] * 3 + [("u", "g", "2020", 1)] * 2
    df = spark.createDataFrame(rows, "user_id string, goal_id string, created_at string, value int")
    report = sort_report(duplicate_rows(df, df.columns), goal_report_order(df.columns, "created_at"))
    assert [(r.created_at, r.row_num, r.value) for r in report.collect()] == [("2020", 2, 1), ("2019", 2, 5), ("2019", 2, 7), ("2019", 3, 5), ("2019", 3, 7)]


def test_large_duplicate_group_expands_in_several_tasks(spark):
    rows = [("hot",)] * 100 + [("b",)] * 3 + [(None,)] * 2
    report = duplicate_rows(spark.createDataFrame(rows, "k string"), ["k"], chunk=10)
    got = report.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.row_num for r in got if r.k == "hot") == list(range(2, 101))
    assert sorted((r.k or "", r.row_num) for r in got if r.k != "hot") == [("", 2), ("b", 2), ("b", 3)]
    assert len({r.task for r in got if r.k == "hot"}) > 1


def test_lookup_references_are_checked_together(spark):
    tables = {
        "child": spark.createDataFrame([(1, "x"), (7, "x"), (7, None), (None, "y")], "p int, q string"),
        "numbers": spark.createDataFrame([(1,), (2,)], "id int"),
        "names": spark.createDataFrame([("x",), ("7",)], "id string"),
    }
    found = lookup_id_violations(tables, [("child", "p", "numbers", "id"), ("child", "q", "names", "id")])
    assert sorted(map(tuple, found.collect())) == [("child", "p", "numbers", "7", 2), ("child", "q", "names", "y", 1)]


def test_two_writers_never_share_a_folder(spark, tmp_path, monkeypatch):
    """Of two appends that publish in the same folder, the later one fails and changes nothing."""
    rows = spark.createDataFrame([("a",), ("b",), ("c",)], "v string")
    number = incremental.assign_ids

    def interrupted(*args, **kwargs):
        monkeypatch.setattr(incremental, "assign_ids", number)
        incremental.append_with_ids(spark, str(tmp_path), None, rows, "second")
        return number(*args, **kwargs)

    monkeypatch.setattr(incremental, "assign_ids", interrupted)
    with pytest.raises(AnalysisException):
        incremental.append_with_ids(spark, str(tmp_path), None, rows, "first")
    table = incremental.append_with_ids(spark, str(tmp_path), None, rows, "first")
    assert table.deliveries() == {"second"} and table.rows("table") == 3


def test_repeated_ids_are_found_by_bitmaps(spark):
    dense = spark.range(1, 100_001).repartition(5)
    assert repeated_id_violations({"a": dense, "b": dense.limit(0)}).count() == 0
    planted = dense.union(spark.createDataFrame([(40_000,), (40_000,), (None,), (32_768,)], "id long"))
    found = repeated_id_violations({"a": dense, "b": planted})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("b", 40_000, 3), ("b", 32_768, 2), ("b", None, 1)], key=str)


def test_repeated_ids_are_sought_without_sorting_rows(spark):
    ids_twice = spark.range(1, 1000).unionByName(spark.range(5, 6))
    found = repeated_id_violations({"a": ids_twice})
    assert [tuple(row) for row in found.collect()] == [("a", 5, 2)]
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_large_tables_are_numbered_by_tasks_of_bounded_size(spark):
    numbered = ids.assign_ids(spark.range(1000).toDF("k"), rows_per_bucket=50)
    assert sorted(row.id for row in numbered.collect()) == list(range(1, 1001))
    assert numbered.rdd.getNumPartitions() == 20
