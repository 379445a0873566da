"""Staging and cleaning of the six goal-tracking entities.

Staging aligns the feeds by position (or maps integration columns by name) and
tags each row with its feed, keeping text byte for byte. Cleaning is one
projection per entity: flags, status codes, missing markers, four timestamp
encodings, dates, money and activity names, all as native expressions with no
shuffle. Each entity also exposes its parsers, so the type-violation report
judges values with exactly the rules cleaning applies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import standardize as S
from tablewright.operators.reshape import add_column, map_columns, rename_columns, update_columns, update_where
from tablewright.plans import schemas as sch
from tablewright.plans import vocabularies as voc
from tablewright.sources.staging import stage_table, union_sources

RawTables = Mapping[str, DataFrame]


# -- staging ---------------------------------------------------------------

def stage_goal_feeds(raw: RawTables) -> DataFrame:
    """The three goal feeds by position under the main feed's names, tagged with ``data_source``."""
    return union_sources([(feed, stage_table(raw[table], sch.STAGED_GOALS)) for feed, table in sch.GOAL_FEEDS])


def stage_datapoint_feeds(raw: RawTables) -> DataFrame:
    """The three datapoint feeds by position, tagged with ``data_source``."""
    return union_sources(
        [(feed, stage_table(raw[table], sch.STAGED_DATAPOINTS)) for feed, table in sch.DATAPOINT_FEEDS]
    )


def stage_pledges(raw: RawTables) -> DataFrame:
    return union_sources([(feed, stage_table(raw[table], sch.STAGED_PLEDGES)) for feed, table in sch.PLEDGE_FEEDS])


def stage_slope_history(raw: RawTables) -> DataFrame:
    return union_sources(
        [(feed, stage_table(raw[table], sch.STAGED_SLOPE_HISTORY)) for feed, table in sch.SLOPE_FEEDS]
    )


def stage_fitbit_autodata(raw: RawTables) -> DataFrame:
    """The fitbit integration table under canonical names (loaded by name, no feed tag)."""
    return map_columns(raw["fitbit_autodata"], sch.FITBIT_NAMES)


def stage_strava_autodata(raw: RawTables) -> DataFrame:
    """The strava integration table under canonical names (loaded by name, no feed tag)."""
    return map_columns(raw["strava_autodata"], sch.STRAVA_NAMES)


# -- cleaning --------------------------------------------------------------

def clean_goals(staged: DataFrame) -> DataFrame:
    """Three flags to booleans, end state to a status code, four times to UTC, blank labels to NULL."""
    cleaned = update_columns(
        staged,
        {
            **{c: S.flag_to_boolean(c) for c in ("has_credit_card", "is_archived", "has_no_excuses")},
            **{c: S.blank_to_null(c) for c in ("premium_plan", "autodata_source")},
            **{c: S.offset_text_to_utc(c) for c in ("created_at", "target_date", "updated_at")},
            "end_date": S.offset_text_to_utc("end_date", allow_fraction=True),
            "end_state": S.encode_cases("end_state", voc.END_STATE_CODES, voc.ONGOING_CODE),
        },
    )
    return rename_columns(cleaned, {"end_state": "completion_status"})


def clean_datapoints(staged: DataFrame) -> DataFrame:
    """Parent creation time to UTC, logged time from UTC text, entry day to a date."""
    return update_columns(
        staged,
        {
            "created_at": S.offset_text_to_utc("created_at"),
            "logged_at": S.zulu_text_to_timestamp("logged_at"),
            "entry_date": S.text_to_date("entry_date"),
        },
    )


def clean_pledges(staged: DataFrame) -> DataFrame:
    """Creation time to UTC, epoch log time, dash markers to NULL, amount to money."""
    return update_columns(
        staged,
        {
            "created_at": S.offset_text_to_utc("created_at"),
            "logged_at": S.epoch_text_to_timestamp("logged_at", markers=[voc.DASH]),
            "new_amount": S.text_to_money("new_amount", markers=[voc.DASH]),
            "event": S.markers_to_null("event", [voc.DASH]),
        },
    )


def clean_slope_history(staged: DataFrame) -> DataFrame:
    """Creation time to UTC, segment end from epoch with two missing markers, numbers to floats."""
    return update_columns(
        staged,
        {
            "created_at": S.offset_text_to_utc("created_at"),
            "end_date": S.epoch_text_to_timestamp("end_date", markers=[voc.DASH, voc.EPOCH_MARKER]),
            "value": S.text_to_float("value", markers=[voc.DASH]),
            "rate": S.text_to_float("rate", markers=[voc.DASH]),
        },
    )


def clean_fitbit_autodata(staged: DataFrame) -> DataFrame:
    """Creation time to UTC; metric names unchanged."""
    return update_columns(staged, {"created_at": S.offset_text_to_utc("created_at")})


def clean_strava_autodata(staged: DataFrame) -> DataFrame:
    """Creation time to UTC, metric alias merged, activity snake-cased and grouped."""
    cleaned = update_columns(staged, {"created_at": S.offset_text_to_utc("created_at"), "activity_type": S.snake_case("activity_type")})
    for alias, metric in voc.STRAVA_METRIC_ALIASES.items():
        cleaned = update_where(cleaned, F.col("metrics") == alias, {"metrics": F.lit(metric)})
    return add_column(cleaned, "activity_group", S.classify_values("activity_type", voc.ACTIVITY_TAXONOMY))


# -- parsers, for the type-violation report --------------------------------
# column -> (parsed value, exempt). A non-NULL value that is not exempt and
# parses to NULL is unparseable.

def _never() -> Column:
    return F.lit(False)


def _blank(c: str) -> Column:
    return F.col(c) == F.lit("")


def _dash(c: str) -> Column:
    return F.col(c) == F.lit(voc.DASH)


def goal_parsers() -> dict[str, tuple[Column, Column]]:
    return {
        "created_at": (S.offset_text_to_utc("created_at"), _never()),
        "end_date": (S.offset_text_to_utc("end_date", allow_fraction=True), _blank("end_date")),
        "target_date": (S.offset_text_to_utc("target_date"), _never()),
        "updated_at": (S.offset_text_to_utc("updated_at"), _never()),
    }


def datapoint_parsers() -> dict[str, tuple[Column, Column]]:
    return {
        "created_at": (S.offset_text_to_utc("created_at"), _never()),
        "logged_at": (S.zulu_text_to_timestamp("logged_at"), _blank("logged_at")),
        "entry_date": (S.text_to_date("entry_date"), _blank("entry_date")),
    }


def pledge_parsers() -> dict[str, tuple[Column, Column]]:
    return {
        "created_at": (S.offset_text_to_utc("created_at"), _never()),
        "logged_at": (S.epoch_text_to_timestamp("logged_at", markers=[voc.DASH]), _dash("logged_at")),
        "new_amount": (S.text_to_money("new_amount", markers=[voc.DASH]), _dash("new_amount")),
    }


def slope_parsers() -> dict[str, tuple[Column, Column]]:
    return {
        "created_at": (S.offset_text_to_utc("created_at"), _never()),
        "end_date": (
            S.epoch_text_to_timestamp("end_date", markers=[voc.DASH, voc.EPOCH_MARKER]),
            F.col("end_date").isin(voc.DASH, voc.EPOCH_MARKER),
        ),
        "value": (S.text_to_float("value"), _dash("value")),
        "rate": (S.text_to_float("rate"), _dash("rate")),
    }


def autodata_parsers() -> dict[str, tuple[Column, Column]]:
    return {"created_at": (S.offset_text_to_utc("created_at"), _never())}
