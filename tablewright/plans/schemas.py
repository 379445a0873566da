"""Declared schemas of the goal-tracking exports and of their staging tables.

Feeds of one kind share column order but not names, so each raw table has its
own declared schema and the staging schema is applied by position.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType, StructField, StructType

_TYPES = {"string": StringType(), "double": DoubleType(), "float": FloatType(), "int": IntegerType()}


def _schema(columns: str) -> StructType:
    """``"name type, name type"`` to a schema of nullable fields (built without a session)."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


# Raw exports, one schema per file, in column order.
RAW_SCHEMAS: dict[str, StructType] = {
    "main_goals": _schema(
        "user_id string, has_credit_card string, premium_plan string, goal_id string, created_at string, "
        "end_state string, end_date string, is_archived string, goal_type string, slope double, "
        "target_date string, respite_days int, has_no_excuses string, autodata_source string, updated_at string"
    ),
    "main_datapoints": _schema(
        "user_id string, goal_id string, created_at string, logged_at string, value double, entry_date string"
    ),
    "main_pledges": _schema(
        "user_id string, goal_id string, created_at string, logged_at string, new_amount string, event string"
    ),
    "main_slope_history": _schema(
        "user_id string, goal_id string, created_at string, end_date string, value string, rate string"
    ),
    "fitbit_autodata": _schema("user string, slug string, createdat string, fitbit_field string"),
    "strava_autodata": _schema("user string, slug string, createdat string, metric string, activityTypes string"),
}
_VENDOR_GOALS = _schema(
    "username string, has_ccard string, plan string, slug string, createdat string, state string, "
    "enddate string, archived string, goal_type string, slope double, goaldate string, respite int, "
    "noexcuses string, autodata string, updatedat string"
)
_VENDOR_DATAPOINTS = _schema(
    "username string, slug string, createdat string, loggedat string, value double, daystamp string"
)
RAW_SCHEMAS.update(
    {
        "strava_goals": _VENDOR_GOALS,
        "fitbit_goals": _VENDOR_GOALS,
        "strava_datapoints": _VENDOR_DATAPOINTS,
        "fitbit_datapoints": _VENDOR_DATAPOINTS,
    }
)

RAW_TABLES = (
    "main_goals",
    "strava_goals",
    "fitbit_goals",
    "main_datapoints",
    "strava_datapoints",
    "fitbit_datapoints",
    "main_pledges",
    "main_slope_history",
    "fitbit_autodata",
    "strava_autodata",
)

# Feeds in union order, for the entities exported by more than one feed.
FEEDS = ("main", "strava", "fitbit")
GOAL_FEEDS = tuple((feed, f"{feed}_goals") for feed in FEEDS)
DATAPOINT_FEEDS = tuple((feed, f"{feed}_datapoints") for feed in FEEDS)
PLEDGE_FEEDS = (("main", "main_pledges"),)
SLOPE_FEEDS = (("main", "main_slope_history"),)

# Staging schemas (before the feed tag), applied by position.
STAGED_GOALS = _schema(
    "user_id string, has_credit_card string, premium_plan string, goal_id string, created_at string, "
    "end_state string, end_date string, is_archived string, goal_type string, slope float, "
    "target_date string, respite_days int, has_no_excuses string, autodata_source string, updated_at string"
)
STAGED_DATAPOINTS = _schema(
    "user_id string, goal_id string, created_at string, logged_at string, value float, entry_date string"
)
STAGED_PLEDGES = _schema(
    "user_id string, goal_id string, created_at string, logged_at string, new_amount string, event string"
)
STAGED_SLOPE_HISTORY = _schema(
    "user_id string, goal_id string, created_at string, end_date string, value string, rate string"
)

# Feeds of a CSV delivery by staging table: (feed, file name, columns of the file, staging schema).
_BY_ENTITY = {
    "goals": ("main_goals", _VENDOR_GOALS, STAGED_GOALS),
    "datapoints": ("main_datapoints", _VENDOR_DATAPOINTS, STAGED_DATAPOINTS),
    "pledges": ("main_pledges", RAW_SCHEMAS["main_pledges"], STAGED_PLEDGES),
    "slope_history": ("main_slope_history", RAW_SCHEMAS["main_slope_history"], STAGED_SLOPE_HISTORY),
}
DELIVERY_FEEDS: dict[str, list[tuple[str, str, StructType, StructType]]] = {
    entity: [(feed, f"{feed}_{entity}", RAW_SCHEMAS[main] if feed == "main" else vendor, staged) for feed in FEEDS]
    for entity, (main, vendor, staged) in _BY_ENTITY.items()
}
_STAGED_FITBIT = _schema("user_id string, goal_id string, created_at string, metrics string")
_STAGED_STRAVA = _schema("user_id string, goal_id string, created_at string, metrics string, activity_type string")
DELIVERY_FEEDS["fitbit_autodata"] = [("fitbit", "fitbit_autodata", RAW_SCHEMAS["fitbit_autodata"], _STAGED_FITBIT)]
DELIVERY_FEEDS["strava_autodata"] = [("strava", "strava_autodata", RAW_SCHEMAS["strava_autodata"], _STAGED_STRAVA)]

# Integration tables load by name: raw name -> staging name.
FITBIT_NAMES = {"user_id": "user", "goal_id": "slug", "created_at": "createdat", "metrics": "fitbit_field"}
STRAVA_NAMES = {
    "user_id": "user",
    "goal_id": "slug",
    "created_at": "createdat",
    "metrics": "metric",
    "activity_type": "activityTypes",
}

GOAL_KEY = ("user_id", "goal_id", "created_at")

# Declared text widths of the staging tables (characters).
_GOAL_NARROW = ("end_state", "is_archived", "goal_type", "has_no_excuses")
GOAL_WIDTHS = {
    f.name: (50 if f.name in _GOAL_NARROW else 255)
    for f in STAGED_GOALS.fields
    if f.dataType.typeName() == "string"
}


def child_widths(columns) -> dict[str, int]:
    """Child tables: user and goal ids hold 64 characters, other text 50."""
    return {c: (64 if c in ("user_id", "goal_id") else 50) for c in columns}
