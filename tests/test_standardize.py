"""Value-level edge cases of the standardizing expressions, in two session time zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.functions import standardize as S
from tablewright.functions.shapes import text_shape
from tablewright.plans import vocabularies as voc


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_flags(spark):
    got = _apply(spark, ["TRUE", "true", "FALSE", "yes", "1", "", None], S.flag_to_boolean)
    assert got == [True, True, False, False, False, False, False]


def test_status_codes_and_shift(spark):
    codes = _apply(spark, ["lost", "won", "paused", "", None, "LOST"], lambda c: S.encode_cases(c, voc.END_STATE_CODES, 2))
    assert codes == [0, 1, 2, 2, 2, 0]
    assert _apply(spark, [0, 1, 2], lambda c: S.shift_codes(c, 1), "int") == [1, 2, 3]


def test_blank_and_markers(spark):
    assert _apply(spark, ["", " ", None, "x"], S.blank_to_null) == [None, " ", None, "x"]
    assert _apply(spark, ["-", "-3.5", "P--", None], lambda c: S.markers_to_null(c, ["-"])) == [None, "-3.5", "P--", None]


def test_aliases_snake_case_and_groups(spark):
    assert _apply(spark, ["weighted_duration2", "miles"], lambda c: S.recode_values(c, voc.STRAVA_METRIC_ALIASES)) == [
        "weighted_duration",
        "miles",
    ]
    raw = ["StandUpPaddling", "RockClimbing", "EBikeRide", "Wheelchair", "WheelChair", None]
    snake = _apply(spark, raw, S.snake_case)
    assert snake == ["stand_up_paddling", "rock_climbing", "ebike_ride", "wheelchair", "wheel_chair", None]
    groups = _apply(spark, raw, lambda c: S.classify_values(S.snake_case(c), voc.ACTIVITY_TAXONOMY))
    assert groups == ["water_sports", "other", None, None, "adaptive_sports", None]


def test_offset_text_to_utc(spark, zone):
    values = [
        "2019-01-01T22:30:00-05:00",
        "2019-01-01T03:00:00+05:30",
        "2019-03-10T02:30:00+00:00",
        "2019-02-30T00:00:00+00:00",
        "2019-01-01T00:00:00+19:00",
        "2019-01-01T00:00:00Z",
        "2019-01-01T00:00:00.500+00:00",
        "2019-01-01T00:00:00+00:75",
        "",
        None,
    ]
    got = _apply(spark, values, S.offset_text_to_utc)
    assert got == [
        dt.datetime(2019, 1, 2, 3, 30),
        dt.datetime(2018, 12, 31, 21, 30),
        dt.datetime(2019, 3, 10, 2, 30),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_offset_text_with_fraction_truncates(spark, zone):
    got = _apply(spark, ["2019-12-31T23:59:59.987-08:00", "", "2019-01-01T00:00:00+14:00"], lambda c: S.offset_text_to_utc(c, True))
    assert got == [dt.datetime(2020, 1, 1, 7, 59, 59), None, dt.datetime(2018, 12, 31, 10, 0)]


def test_zulu(spark, zone):
    values = ["2019-06-01T12:00:00Z", "2019-06-01T12:00:00.999Z", "", "2019-06-01T12:00:00+00:00", None]
    assert _apply(spark, values, S.zulu_text_to_timestamp) == [
        dt.datetime(2019, 6, 1, 12),
        dt.datetime(2019, 6, 1, 12),
        None,
        None,
        None,
    ]


def test_epoch(spark, zone):
    values = ["1546300800", "1546300800.75", "61200", "-", "-5", "abc", "99999999999999999999", None]
    plain = _apply(spark, values, lambda c: S.epoch_text_to_timestamp(c, ["-"]))
    assert plain == [
        dt.datetime(2019, 1, 1),
        dt.datetime(2019, 1, 1),
        dt.datetime(1970, 1, 1, 17),
        None,
        None,
        None,
        None,
        None,
    ]
    slope = _apply(spark, ["61200", "1546300800"], lambda c: S.epoch_text_to_timestamp(c, ["-", "61200"]))
    assert slope == [None, dt.datetime(2019, 1, 1)]


def test_dates(spark):
    values = ["2019-01-02", "20190102", "", "2019/01/02", "20190230", None]
    assert _apply(spark, values, S.text_to_date) == [dt.date(2019, 1, 2), dt.date(2019, 1, 2), None, None, None, None]


def test_money_and_float(spark):
    money = _apply(spark, ["5", "5.50", "-", "123456789", "5.555", "", None], S.text_to_money)
    assert money == [Decimal("5.00"), Decimal("5.50"), None, None, None, None, None]
    floats = _apply(spark, ["-3.5", "12", "-", "1e5", "NaN", ""], S.text_to_float)
    assert floats == [-3.5, 12.0, None, None, None, None]


def test_text_shapes(spark):
    values = [
        None,
        "",
        "-",
        "2019-01-01T00:00:00+01:00",
        "2019-01-01T00:00:00.12-01:00",
        "2019-01-01T00:00:00Z",
        "2019-01-01T00:00:00.1Z",
        "2019-01-01",
        "20190101",
        "1546300800",
        "1546300800.5",
        "2019/01/01",
    ]
    assert _apply(spark, values, text_shape) == [
        "null",
        "blank",
        "marker",
        "offset",
        "offset_fraction",
        "zulu",
        "zulu_fraction",
        "date",
        "compact_date",
        "epoch",
        "epoch_fraction",
        "other",
    ]


def test_a_final_line_end_makes_other_text(spark):
    values = ["2019-06-01T12:00:00Z\n", "2019-06-01\n", "1559390400\n", "10\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = df.select(S.zulu_text_to_timestamp("v").alias("a"), S.text_to_date("v").alias("b"), S.epoch_text_to_timestamp("v").alias("c"), S.text_to_money("v").alias("d"), text_shape("v").alias("e"))
    assert [tuple(r) for r in parsed.collect()] == [(None, None, None, None, "other")] * 4
