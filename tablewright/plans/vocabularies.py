"""Fixed vocabularies of the goal-tracking model; ids run from 1 in the listed order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.dimensions import seed_dimension

# Premium plans and their monthly fee in dollars.
PREMIUM_PLANS = [
    ("beelite", Decimal("8.00")),
    ("planbee", Decimal("16.00")),
    ("infinibee", Decimal("8.00")),
    ("beeplus", Decimal("16.00")),
    ("beemium", Decimal("32.00")),
]

# Goal outcomes; a goal's status code is its position here minus one.
COMPLETION_STATUS = ["lost", "won", "ongoing"]

GOAL_TYPES = ["hustler", "fatloser", "biker", "drinker", "inboxer", "gainer", "netcalorie", "custom"]

# Feeds as numbered in the model (not the order in which feeds are unioned).
DATA_SOURCES = ["main", "fitbit", "strava"]

# Pledge event codes.
EVENTS = ["RCM", "P--", "P++", "SDN", "RRL", "SHC", "CRD", "SSD", "CSD"]

STRAVA_METRICS = ["duration", "number", "kilometers", "miles", "calories", "weighted_duration"]

# Metric labels exported under another name.
STRAVA_METRIC_ALIASES = {"weighted_duration2": "weighted_duration"}

ACTIVITY_GROUPS = [
    "foot_sports",
    "cycle_sports",
    "water_sports",
    "winter_sports",
    "adaptive_sports",
    "fitness_training",
    "other",
]

# Activity taxonomy: group -> snake-case activity types.
ACTIVITY_TAXONOMY = {
    "foot_sports": ["run", "hike", "walk"],
    "cycle_sports": ["ride", "virtual_ride"],
    "water_sports": ["swim", "canoeing", "stand_up_paddling", "surfing", "rowing", "windsurf", "kayaking", "kitesurf"],
    "winter_sports": ["ice_skate", "alpine_ski", "backcountry_ski", "nordic_ski", "snowboard", "snowshoe"],
    "adaptive_sports": ["wheel_chair", "handcycle"],
    "fitness_training": ["crossfit", "elliptical", "stair_stepper", "weight_training", "workout", "yoga"],
    "other": ["inline_skate", "rock_climbing"],
}

FITBIT_METRICS = [
    "steps",
    "weight",
    "calories_in",
    "calories_out",
    "hours_slept",
    "fairly_active_time",
    "netcalorie",
    "activities",
    "water",
    "body_fat",
    "floors",
]

# End-state labels and their status codes; anything else is ongoing.
END_STATE_CODES = {"lost": 0, "won": 1}
ONGOING_CODE = 2

# Whole-value missing markers.
DASH = "-"
EPOCH_MARKER = "61200"


def _labels(spark: SparkSession, labels: list[str], column: str) -> DataFrame:
    return seed_dimension(spark, [(v,) for v in labels], StructType.fromDDL(f"{column} string"))


def seed_vocabularies(spark: SparkSession) -> dict[str, DataFrame]:
    """The eight fixed lookup tables of the normalized model."""
    return {
        "premium_plans": seed_dimension(spark, PREMIUM_PLANS, StructType.fromDDL("type string, monthly_fee decimal(10,2)")),
        "completion_status": _labels(spark, COMPLETION_STATUS, "type"),
        "goal_types": _labels(spark, GOAL_TYPES, "name"),
        "data_sources": _labels(spark, DATA_SOURCES, "name"),
        "events": _labels(spark, EVENTS, "type"),
        "strava_metrics": _labels(spark, STRAVA_METRICS, "type"),
        "activity_groups": _labels(spark, ACTIVITY_GROUPS, "name"),
        "fitbit_metrics": _labels(spark, FITBIT_METRICS, "type"),
    }
