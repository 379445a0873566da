"""DuckDB SQL stating what each job returns, over the raw exports registered as views.

These restate the jobs independently of Spark, re-deriving every result from
the ten raw tables with CTEs. They test the Spark jobs on small exports; they
are not used to compute anything. Jobs whose result is left partly open
(surrogate ids, a free choice among tied rows, estimates, a fitted model)
have no entry.
"""

from __future__ import annotations

from tablewright.plans import vocabularies as voc


def _offset_sign(c: str) -> str:
    return f"(CASE WHEN substr(right({c}, 6), 1, 1) = '-' THEN -1 ELSE 1 END)"


def _offset_minutes(c: str) -> str:
    return (
        f"({_offset_sign(c)} * (try_cast(substr(right({c}, 6), 2, 2) AS INTEGER) * 60"
        f" + try_cast(right({c}, 2) AS INTEGER)))"
    )


def utc(c: str, fraction: bool = False) -> str:
    """Offset text to its UTC wall time; NULL unless the text has exactly the expected shape."""
    frac = r"(\.[0-9]+)?" if fraction else ""
    shape = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{frac}[+-][0-9]{{2}}:[0-9]{{2}}$"
    return (
        f"(CASE WHEN regexp_matches({c}, '{shape}') AND try_cast(right({c}, 2) AS INTEGER) < 60"
        f" AND {_offset_minutes(c)} BETWEEN -720 AND 840"
        f" THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') - to_minutes(CAST({_offset_minutes(c)} AS BIGINT)) END)"
    )


def zulu(c: str) -> str:
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"
    return f"(CASE WHEN regexp_matches({c}, '{shape}') THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)"


def day(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)"
        f" WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)"
    )


def epoch(c: str, markers: tuple[str, ...] = ("-",)) -> str:
    excluded = ", ".join(f"'{m}'" for m in markers)
    secs = f"try_cast(regexp_extract({c}, '^([0-9]+)', 1) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]+(\\.[0-9]+)?$') AND {c} NOT IN ({excluded})"
        f" AND {secs} <= 253402300799 THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds({secs}) END)"
    )


def money(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]{{1,2}})?$') THEN try_cast({c} AS DECIMAL(10,2)) END)"


def number(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN try_cast({c} AS FLOAT) END)"


def flag(c: str) -> str:
    return f"coalesce(upper({c}) = 'TRUE', false)"


def snake(c: str) -> str:
    return f"lower(regexp_replace({c}, '([a-z])([A-Z])', '\\1_\\2', 'g'))"


def group_of(c: str) -> str:
    whens = " ".join(
        f"WHEN {c} IN ({', '.join(repr(t) for t in types)}) THEN '{g}'" for g, types in voc.ACTIVITY_TAXONOMY.items()
    )
    return f"(CASE {whens} END)"


def _goal_feed(table: str, feed: str, names: list[str]) -> str:
    (uid, card, plan, gid, created, state, end, archived, gtype, slope, target, respite, noexc, auto, updated) = names
    return (
        f"SELECT {uid} AS user_id, {card} AS has_credit_card, {plan} AS premium_plan, {gid} AS goal_id,"
        f" {created} AS created_at, {state} AS end_state, {end} AS end_date, {archived} AS is_archived,"
        f" {gtype} AS goal_type, CAST({slope} AS FLOAT) AS slope, {target} AS target_date,"
        f" {respite} AS respite_days, {noexc} AS has_no_excuses, {auto} AS autodata_source,"
        f" {updated} AS updated_at, '{feed}' AS data_source FROM {table}"
    )


_MAIN_GOAL = "user_id has_credit_card premium_plan goal_id created_at end_state end_date is_archived goal_type slope target_date respite_days has_no_excuses autodata_source updated_at".split()
_VENDOR_GOAL = "username has_ccard plan slug createdat state enddate archived goal_type slope goaldate respite noexcuses autodata updatedat".split()

STAGED_GOALS = (
    "staged_goals AS ("
    + _goal_feed("main_goals", "main", _MAIN_GOAL)
    + " UNION ALL "
    + _goal_feed("strava_goals", "strava", _VENDOR_GOAL)
    + " UNION ALL "
    + _goal_feed("fitbit_goals", "fitbit", _VENDOR_GOAL)
    + ")"
)

STAGED_DATAPOINTS = (
    "staged_datapoints AS ("
    "SELECT user_id, goal_id, created_at, logged_at, CAST(value AS FLOAT) AS value, entry_date, 'main' AS data_source FROM main_datapoints"
    " UNION ALL SELECT username, slug, createdat, loggedat, CAST(value AS FLOAT), daystamp, 'strava' FROM strava_datapoints"
    " UNION ALL SELECT username, slug, createdat, loggedat, CAST(value AS FLOAT), daystamp, 'fitbit' FROM fitbit_datapoints)"
)

STAGED_PLEDGES = "staged_pledges AS (SELECT *, 'main' AS data_source FROM main_pledges)"
STAGED_SLOPE = "staged_slope AS (SELECT *, 'main' AS data_source FROM main_slope_history)"
STAGED_FITBIT = (
    "staged_fitbit AS (SELECT \"user\" AS user_id, slug AS goal_id, createdat AS created_at, fitbit_field AS metrics FROM fitbit_autodata)"
)
STAGED_STRAVA = (
    "staged_strava AS (SELECT \"user\" AS user_id, slug AS goal_id, createdat AS created_at, metric AS metrics,"
    " \"activityTypes\" AS activity_type FROM strava_autodata)"
)

CLEAN_GOALS = (
    "clean_goals AS (SELECT user_id, "
    + flag("has_credit_card") + " AS has_credit_card, nullif(premium_plan, '') AS premium_plan, goal_id, "
    + utc("created_at") + " AS created_at, "
    "CAST(CASE lower(end_state) WHEN 'lost' THEN 0 WHEN 'won' THEN 1 ELSE 2 END AS INTEGER) AS completion_status, "
    + utc("end_date", fraction=True) + " AS end_date, "
    + flag("is_archived") + " AS is_archived, goal_type, slope, "
    + utc("target_date") + " AS target_date, respite_days, "
    + flag("has_no_excuses") + " AS has_no_excuses, nullif(autodata_source, '') AS autodata_source, "
    + utc("updated_at") + " AS updated_at, data_source FROM staged_goals)"
)

CLEAN_DATAPOINTS = (
    "clean_datapoints AS (SELECT user_id, goal_id, "
    + utc("created_at") + " AS created_at, " + zulu("logged_at") + " AS logged_at, value, "
    + day("entry_date") + " AS entry_date, data_source FROM staged_datapoints)"
)

CLEAN_PLEDGES = (
    "clean_pledges AS (SELECT user_id, goal_id, "
    + utc("created_at") + " AS created_at, " + epoch("logged_at") + " AS logged_at, "
    "CASE WHEN new_amount <> '-' THEN " + money("new_amount") + " END AS new_amount, "
    "CASE WHEN event <> '-' THEN event END AS event, data_source FROM staged_pledges)"
)

CLEAN_SLOPE = (
    "clean_slope AS (SELECT user_id, goal_id, "
    + utc("created_at") + " AS created_at, " + epoch("end_date", ("-", "61200")) + " AS end_date, "
    + number("value") + " AS value, " + number("rate") + " AS rate, data_source FROM staged_slope)"
)

CLEAN_FITBIT = "clean_fitbit AS (SELECT user_id, goal_id, " + utc("created_at") + " AS created_at, metrics FROM staged_fitbit)"

CLEAN_STRAVA = (
    "clean_strava AS (SELECT user_id, goal_id, " + utc("created_at") + " AS created_at,"
    " CASE WHEN metrics = 'weighted_duration2' THEN 'weighted_duration' ELSE metrics END AS metrics, "
    + snake("activity_type") + " AS activity_type, " + group_of(snake("activity_type")) + " AS activity_group FROM staged_strava)"
)



def _position(c: str, labels: list[str]) -> str:
    """1-based position of lower(c) among the labels (compared lower-cased), NULL if absent."""
    whens = " ".join(f"WHEN '{v.lower()}' THEN {i}" for i, v in enumerate(labels, start=1))
    return f"CAST(CASE lower({c}) {whens} END AS INTEGER)"


INTEGRATIONS = (
    "integrations AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, min(autodata_source), lower(autodata_source)) AS INTEGER) AS id,"
    " min(autodata_source) AS name FROM clean_goals WHERE autodata_source IS NOT NULL GROUP BY lower(autodata_source))"
)

GOALS = (
    "goals AS (SELECT g.user_id, g.goal_id, g.created_at, CAST(g.completion_status + 1 AS INTEGER) AS status_id, g.end_date,"
    " g.is_archived, " + _position("g.goal_type", voc.GOAL_TYPES) + " AS goal_type_id, g.slope, g.target_date, g.respite_days,"
    " g.has_no_excuses, i.id AS autodata_id, g.updated_at, "
    + _position("g.data_source", ["main", "fitbit", "strava"])
    + " AS data_source_id FROM clean_goals g LEFT JOIN integrations i ON lower(g.autodata_source) = lower(i.name))"
)

DATAPOINT_ROWS = "dp AS (SELECT user_id, goal_id, created_at, logged_at, value, entry_date FROM clean_datapoints)"


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


_G = (STAGED_GOALS,)
_CG = (STAGED_GOALS, CLEAN_GOALS)
_GOALS = (STAGED_GOALS, CLEAN_GOALS, INTEGRATIONS, GOALS)
_CD = (STAGED_DATAPOINTS, CLEAN_DATAPOINTS)
_DP = (STAGED_DATAPOINTS, CLEAN_DATAPOINTS, DATAPOINT_ROWS)
_CP = (STAGED_PLEDGES, CLEAN_PLEDGES)
_CS = (STAGED_SLOPE, CLEAN_SLOPE)
_CF = (STAGED_FITBIT, CLEAN_FITBIT)
_CSA = (STAGED_STRAVA, CLEAN_STRAVA)


def _dup_report(cte: str, source: str, keys: list[str], show: list[str]) -> str:
    cols = ", ".join(keys)
    shown = ", ".join(show)
    rest = [f"{c} ASC NULLS FIRST" for c in show[3:]]
    order = ", ".join(["user_id ASC NULLS FIRST", "goal_id ASC NULLS FIRST", "created_at DESC NULLS LAST", "row_num", *rest])
    return (
        _with(*cte)
        + f", numbered AS (SELECT {cols}, row_number() OVER (PARTITION BY {cols}) AS rn FROM {source})"
        f" SELECT {shown}, CAST(rn AS INTEGER) AS row_num FROM numbered WHERE rn > 1 ORDER BY {order}"
    )


GK = ["user_id", "goal_id", "created_at"]

GOAL_DUPLICATES = _dup_report(_G, "staged_goals", GK, GK)
DATAPOINT_DUPLICATES = _dup_report(
    (STAGED_DATAPOINTS,), "staged_datapoints", [*GK, "logged_at", "value", "entry_date", "data_source"],
    [*GK, "logged_at", "value", "entry_date"],
)
PLEDGE_DUPLICATES = _dup_report(
    (STAGED_PLEDGES,), "staged_pledges", [*GK, "logged_at", "new_amount", "event", "data_source"],
    [*GK, "logged_at", "new_amount", "event"],
)
FITBIT_DUPLICATES = _dup_report((STAGED_FITBIT,), "staged_fitbit", GK, GK)
STRAVA_DUPLICATES = _dup_report((STAGED_STRAVA,), "staged_strava", [*GK, "activity_type"], [*GK, "activity_type"])
SLOPE_HISTORY_DUPLICATES = _dup_report(
    (STAGED_SLOPE,), "staged_slope", [*GK, "end_date", "value", "rate", "data_source"],
    [*GK, "end_date", "value", "rate", "data_source"],
)

PLAN_CONFLICTS = _with(*_G) + (
    ", r AS (SELECT user_id, premium_plan FROM staged_goals WHERE premium_plan IS NOT NULL)"
    " SELECT a.user_id, a.premium_plan AS value_a, b.premium_plan AS value_b FROM r a JOIN r b"
    " ON a.user_id = b.user_id AND lower(a.premium_plan) <> lower(b.premium_plan)"
)

PLAN_CONFLICT_COUNTS = _with(*_G) + (
    ", r AS (SELECT user_id, premium_plan FROM staged_goals WHERE premium_plan IS NOT NULL)"
    " SELECT a.user_id, a.premium_plan AS value_a, b.premium_plan AS value_b, CAST(count(*) AS BIGINT) AS pairs"
    " FROM r a JOIN r b ON a.user_id = b.user_id AND lower(a.premium_plan) <> lower(b.premium_plan) GROUP BY ALL"
)

CLEANED_GOAL_KEY_DUPLICATES = _with(*_G) + (
    ", c AS (SELECT user_id, goal_id, created_at AS raw, data_source, " + utc("created_at") + " AS created_at FROM staged_goals)"
    " SELECT user_id, goal_id, created_at, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT raw) AS BIGINT) AS raw_texts,"
    " CAST(count(DISTINCT data_source) AS BIGINT) AS feeds FROM c WHERE created_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"
)

_RAW_TABLES = (
    "main_goals strava_goals fitbit_goals main_datapoints strava_datapoints fitbit_datapoints main_pledges"
    " main_slope_history fitbit_autodata strava_autodata"
).split()

RAW_REPEAT_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,"
    f" CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows"
    for t in _RAW_TABLES
)

_STRING_COLUMNS = {
    "main_goals": [c for c in _MAIN_GOAL if c not in ("slope", "respite_days")],
    "strava_goals": [c for c in _VENDOR_GOAL if c not in ("slope", "respite")],
    "fitbit_goals": [c for c in _VENDOR_GOAL if c not in ("slope", "respite")],
    "main_datapoints": ["user_id", "goal_id", "created_at", "logged_at", "entry_date"],
    "strava_datapoints": ["username", "slug", "createdat", "loggedat", "daystamp"],
    "fitbit_datapoints": ["username", "slug", "createdat", "loggedat", "daystamp"],
    "main_pledges": ["user_id", "goal_id", "created_at", "logged_at", "new_amount", "event"],
    "main_slope_history": ["user_id", "goal_id", "created_at", "end_date", "value", "rate"],
    "fitbit_autodata": ["user", "slug", "createdat", "fitbit_field"],
    "strava_autodata": ["user", "slug", "createdat", "metric", "activityTypes"],
}

NULL_MARKER_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,"
    f" CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls,"
    f" CAST(count(*) FILTER (WHERE \"{c}\" = '') AS BIGINT) AS blanks,"
    f" CAST(count(*) FILTER (WHERE \"{c}\" = '-') AS BIGINT) AS dashes,"
    f" CAST(count(*) FILTER (WHERE \"{c}\" = '61200') AS BIGINT) AS epoch_markers FROM {t}"
    for t, cols in _STRING_COLUMNS.items()
    for c in cols
)

_TIME_COLUMNS = {
    "main_goals": ["created_at", "end_date", "target_date", "updated_at"],
    "strava_goals": ["createdat", "enddate", "goaldate", "updatedat"],
    "fitbit_goals": ["createdat", "enddate", "goaldate", "updatedat"],
    "main_datapoints": ["created_at", "logged_at", "entry_date"],
    "strava_datapoints": ["createdat", "loggedat", "daystamp"],
    "fitbit_datapoints": ["createdat", "loggedat", "daystamp"],
    "main_pledges": ["created_at", "logged_at"],
    "main_slope_history": ["created_at", "end_date"],
    "fitbit_autodata": ["createdat"],
    "strava_autodata": ["createdat"],
}


def _shape(c: str) -> str:
    t = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = '' THEN 'blank' WHEN {c} = '-' THEN 'marker'"
        f" WHEN regexp_matches({c}, '^{t}[+-][0-9]{{2}}:[0-9]{{2}}$') THEN 'offset'"
        f" WHEN regexp_matches({c}, '^{t}\\.[0-9]+[+-][0-9]{{2}}:[0-9]{{2}}$') THEN 'offset_fraction'"
        f" WHEN regexp_matches({c}, '^{t}Z$') THEN 'zulu'"
        f" WHEN regexp_matches({c}, '^{t}\\.[0-9]+Z$') THEN 'zulu_fraction'"
        f" WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN 'date'"
        f" WHEN regexp_matches({c}, '^[0-9]{{8}}$') THEN 'compact_date'"
        f" WHEN regexp_matches({c}, '^[0-9]+$') THEN 'epoch'"
        f" WHEN regexp_matches({c}, '^[0-9]+\\.[0-9]+$') THEN 'epoch_fraction' ELSE 'other' END"
    )


TIMESTAMP_FORMAT_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_shape(c)} AS shape, CAST(count(*) AS BIGINT) AS n FROM {t} GROUP BY ALL"
    for t, cols in _TIME_COLUMNS.items()
    for c in cols
)

ACTIVITY_TYPE_MAPPING = _with(STAGED_STRAVA) + (
    "SELECT activity_type AS raw_type, " + snake("activity_type") + " AS activity_type, "
    + group_of(snake("activity_type")) + " AS activity_group, CAST(count(*) AS BIGINT) AS n FROM staged_strava GROUP BY ALL"
)

GOAL_SUCCESS_RATE_BY_TYPE = _with(*_GOALS) + (
    "SELECT goal_type_id, CAST(count(*) FILTER (WHERE status_id = 2) AS BIGINT) AS won,"
    " CAST(count(*) FILTER (WHERE status_id = 1) AS BIGINT) AS lost,"
    " CAST(count(*) FILTER (WHERE status_id = 3) AS BIGINT) AS ongoing,"
    " CASE WHEN count(*) FILTER (WHERE status_id IN (1, 2)) > 0 THEN"
    " CAST(count(*) FILTER (WHERE status_id = 2) AS DOUBLE) / count(*) FILTER (WHERE status_id IN (1, 2)) END AS win_rate"
    " FROM goals GROUP BY goal_type_id"
)

WIN_RATE_BY_PLAN = _with(*_CG) + (
    "SELECT coalesce(lower(premium_plan), 'free') AS plan, CAST(count(*) FILTER (WHERE completion_status = 1) AS BIGINT) AS won,"
    " CAST(count(*) FILTER (WHERE completion_status = 0) AS BIGINT) AS lost,"
    " CAST(count(*) FILTER (WHERE completion_status = 2) AS BIGINT) AS ongoing,"
    " CASE WHEN count(*) FILTER (WHERE completion_status IN (0, 1)) > 0 THEN"
    " CAST(count(*) FILTER (WHERE completion_status = 1) AS DOUBLE) / count(*) FILTER (WHERE completion_status IN (0, 1)) END AS win_rate"
    " FROM clean_goals GROUP BY 1"
)

DERAILMENTS_BY_MONTH = _with(*_GOALS) + (
    "SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS derailments,"
    " CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM goals WHERE status_id = 1 AND end_date IS NOT NULL GROUP BY 1"
)

PREMIUM_PLAN_SUBSCRIBERS = _with(*_CG) + (
    ", catalog(plan, monthly_fee) AS (VALUES ('beelite', 8.00), ('planbee', 16.00), ('infinibee', 8.00),"
    " ('beeplus', 16.00), ('beemium', 32.00), ('free', 0.00))"
    ", held AS (SELECT coalesce(lower(premium_plan), 'free') AS plan, count(DISTINCT user_id) AS users FROM clean_goals"
    " WHERE premium_plan IS NULL OR lower(premium_plan) <> 'free' GROUP BY 1)"
    " SELECT c.plan, CAST(coalesce(h.users, 0) AS BIGINT) AS users, CAST(c.monthly_fee AS DECIMAL(10,2)) AS monthly_fee"
    " FROM catalog c LEFT JOIN held h USING (plan)"
)

TRACKING_METHOD_SHARE = _with(*_GOALS) + (
    ", m AS (SELECT coalesce(i.name, 'manual') AS method FROM goals g LEFT JOIN integrations i ON g.autodata_id = i.id)"
    " SELECT method, CAST(count(*) AS BIGINT) AS goals, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM m) AS share FROM m GROUP BY 1"
)

DATAPOINT_ENTRY_HOURS = _with(*_CD) + (
    "SELECT data_source, CAST(hour(logged_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n"
    " FROM clean_datapoints WHERE logged_at IS NOT NULL GROUP BY ALL"
)

MONTHLY_ACTIVE_USERS = _with(*_DP) + (
    "SELECT CAST(date_trunc('month', logged_at) AS DATE) AS month, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,"
    " CAST(count(*) AS BIGINT) AS datapoints FROM dp WHERE logged_at IS NOT NULL GROUP BY 1"
)

MONTHLY_COHORT_RETENTION = _with(*_CG, STAGED_DATAPOINTS, CLEAN_DATAPOINTS, DATAPOINT_ROWS) + (
    ", cohorts AS (SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month"
    " FROM clean_goals WHERE created_at IS NOT NULL GROUP BY user_id)"
    ", sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1)"
    ", active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', logged_at) AS DATE) AS activity_month FROM dp WHERE logged_at IS NOT NULL)"
    " SELECT c.cohort_month, a.activity_month,"
    " CAST((year(a.activity_month) - year(c.cohort_month)) * 12 + month(a.activity_month) - month(c.cohort_month) AS INTEGER) AS months_since,"
    " CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users,"
    " count(*) / CAST(s.cohort_users AS DOUBLE) AS retention"
    " FROM active a JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_month)"
    " WHERE a.activity_month >= c.cohort_month GROUP BY c.cohort_month, a.activity_month, s.cohort_users"
)

PLEDGE_AMOUNTS_BY_EVENT = _with(*_CP) + (
    ", e AS (SELECT coalesce(CASE lower(event) "
    + " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in voc.EVENTS)
    + " END, 'none') AS event, CAST(date_trunc('month', logged_at) AS DATE) AS month, new_amount FROM clean_pledges)"
    " SELECT event, month, CAST(count(*) AS BIGINT) AS pledges, CAST(sum(new_amount) AS DECIMAL(20,2)) AS total_amount,"
    " CAST(max(new_amount) AS DECIMAL(10,2)) AS max_amount FROM e GROUP BY ALL"
)

STRAVA_ACTIVITY_MIX = _with(*_CSA) + (
    "SELECT activity_group, metrics, CAST(count(*) AS BIGINT) AS rows,"
    " CAST(count(DISTINCT CASE WHEN user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL"
    " THEN (user_id, goal_id, created_at) END) AS BIGINT) AS goals FROM clean_strava GROUP BY ALL"
)

FITBIT_METRIC_MIX = _with(*_CF) + (
    "SELECT metrics, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM clean_fitbit GROUP BY ALL"
)

BACKDATED_ENTRIES = _with(*_CD) + (
    ", b AS (SELECT data_source, user_id, CAST(CAST(logged_at AS DATE) - entry_date AS INTEGER) AS days_back FROM clean_datapoints"
    " WHERE logged_at IS NOT NULL AND entry_date IS NOT NULL)"
    " SELECT data_source, days_back, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users"
    " FROM b WHERE days_back >= 2 GROUP BY ALL"
)

GOAL_DATAPOINT_STATS = _with(*_DP) + (
    "SELECT user_id, goal_id, created_at, CAST(count(*) AS BIGINT) AS n, sum(CAST(value AS DOUBLE)) AS total,"
    " min(logged_at) AS first_logged, max(logged_at) AS last_logged, CAST(count(DISTINCT entry_date) AS BIGINT) AS entry_days"
    " FROM dp GROUP BY ALL"
)

DAILY_GOAL_TOTALS = _with(*_DP) + (
    "SELECT user_id, goal_id, created_at, entry_date, CAST(count(*) AS BIGINT) AS n, sum(CAST(value AS DOUBLE)) AS total,"
    " max(value) AS max_value FROM dp WHERE entry_date IS NOT NULL GROUP BY ALL"
)

# Runs of consecutive entry days per goal key, restated with window maxima
# instead of arg-max aggregates.
GOAL_STREAKS = _with(*_DP) + (
    ", d AS (SELECT DISTINCT user_id, goal_id, created_at, entry_date FROM dp WHERE entry_date IS NOT NULL)"
    ", r AS (SELECT user_id, goal_id, created_at, entry_date,"
    " entry_date - CAST(row_number() OVER (PARTITION BY user_id, goal_id, created_at ORDER BY entry_date) AS INTEGER) AS run"
    " FROM d)"
    ", s AS (SELECT user_id, goal_id, created_at, run, min(entry_date) AS first_day, max(entry_date) AS last_day,"
    " count(*) AS n FROM r GROUP BY ALL)"
    ", t AS (SELECT *, max(n) OVER (PARTITION BY user_id, goal_id, created_at) AS longest,"
    " max(first_day) OVER (PARTITION BY user_id, goal_id, created_at) AS latest FROM s)"
    " SELECT user_id, goal_id, created_at, CAST(sum(n) AS BIGINT) AS entry_days, CAST(count(*) AS BIGINT) AS streaks,"
    " CAST(max(n) AS BIGINT) AS longest_streak, min(first_day) FILTER (WHERE n = longest) AS longest_start,"
    " min(last_day) FILTER (WHERE n = longest) AS longest_end,"
    " CAST(max(n) FILTER (WHERE first_day = latest) AS BIGINT) AS last_streak"
    " FROM t GROUP BY user_id, goal_id, created_at"
)

_COMPLETE = "user_id IS NOT NULL AND goal_id IS NOT NULL AND created_at IS NOT NULL"

GOAL_CHILDREN_COUNTS = _with(*_GOALS, *_DP, *_CP, *_CS, *_CF, *_CSA) + (
    f", k AS (SELECT DISTINCT user_id, goal_id, created_at FROM goals WHERE {_COMPLETE})"
    f", d AS (SELECT user_id, goal_id, created_at, count(*) AS c FROM dp WHERE {_COMPLETE} GROUP BY ALL)"
    f", p AS (SELECT user_id, goal_id, created_at, count(*) AS c FROM clean_pledges WHERE {_COMPLETE} GROUP BY ALL)"
    f", s AS (SELECT user_id, goal_id, created_at, count(*) AS c FROM clean_slope WHERE {_COMPLETE} GROUP BY ALL)"
    f", sa AS (SELECT user_id, goal_id, created_at, count(*) AS c FROM clean_strava WHERE {_COMPLETE} GROUP BY ALL)"
    f", fa AS (SELECT user_id, goal_id, created_at, count(*) AS c FROM clean_fitbit WHERE {_COMPLETE} GROUP BY ALL)"
    " SELECT k.user_id, k.goal_id, k.created_at, CAST(coalesce(d.c, 0) AS BIGINT) AS datapoints,"
    " CAST(coalesce(p.c, 0) AS BIGINT) AS pledges, CAST(coalesce(s.c, 0) AS BIGINT) AS slope_segments,"
    " CAST(coalesce(sa.c, 0) AS BIGINT) AS strava_rows, CAST(coalesce(fa.c, 0) AS BIGINT) AS fitbit_rows FROM k"
    " LEFT JOIN d USING (user_id, goal_id, created_at) LEFT JOIN p USING (user_id, goal_id, created_at)"
    " LEFT JOIN s USING (user_id, goal_id, created_at) LEFT JOIN sa USING (user_id, goal_id, created_at)"
    " LEFT JOIN fa USING (user_id, goal_id, created_at)"
)

USER_ENGAGEMENT = _with(*_GOALS, *_DP) + (
    ", u AS (SELECT DISTINCT user_id FROM clean_goals)"
    ", g AS (SELECT user_id, count(DISTINCT goal_id) AS goals,"
    " count(DISTINCT CASE WHEN created_at IS NOT NULL THEN (goal_id, created_at) END) AS versions FROM goals GROUP BY 1)"
    ", d AS (SELECT user_id, count(*) AS datapoints, count(DISTINCT entry_date) AS active_days, min(logged_at) AS first_logged,"
    " max(logged_at) AS last_logged FROM dp GROUP BY 1)"
    " SELECT u.user_id, CAST(coalesce(g.goals, 0) AS BIGINT) AS goals, CAST(coalesce(g.versions, 0) AS BIGINT) AS versions,"
    " CAST(coalesce(d.datapoints, 0) AS BIGINT) AS datapoints, CAST(coalesce(d.active_days, 0) AS BIGINT) AS active_days,"
    " d.first_logged, d.last_logged FROM u LEFT JOIN g USING (user_id) LEFT JOIN d USING (user_id)"
)

FIRST_ENTRY_DELAY = _with(*_GOALS, *_DP) + (
    f", k AS (SELECT DISTINCT user_id, goal_id, created_at FROM goals WHERE {_COMPLETE})"
    f", f AS (SELECT user_id, goal_id, created_at, min(logged_at) AS first_logged FROM dp WHERE {_COMPLETE} GROUP BY ALL)"
    " SELECT k.user_id, k.goal_id, k.created_at, f.first_logged,"
    " CAST(epoch(f.first_logged) - epoch(k.created_at) AS BIGINT) AS delay_seconds"
    " FROM k LEFT JOIN f USING (user_id, goal_id, created_at)"
)

SLOPE_RATE_CHANGES = _with(*_CS) + (
    "SELECT user_id, goal_id, created_at, CAST(count(*) AS BIGINT) AS segments, min(end_date) AS first_end, max(end_date) AS last_end,"
    " min(rate) AS min_rate, max(rate) AS max_rate, CAST(count(DISTINCT rate) AS BIGINT) AS distinct_rates FROM clean_slope GROUP BY ALL"
)

TOP_USERS_BY_DATAPOINTS = _with(*_DP) + (
    ", c AS (SELECT user_id, count(*) AS datapoints FROM dp GROUP BY 1)"
    " SELECT CAST(row_number() OVER (ORDER BY datapoints DESC, user_id) AS INTEGER) AS rank, user_id,"
    " CAST(datapoints AS BIGINT) AS datapoints FROM c ORDER BY datapoints DESC, user_id LIMIT 100"
)

USER_PLAN_SPANS = _with(*_CG) + (
    "SELECT user_id, coalesce(lower(premium_plan), 'none') AS plan, min(created_at) AS first_seen, max(created_at) AS last_seen,"
    " CAST(count(*) AS BIGINT) AS rows FROM clean_goals WHERE created_at IS NOT NULL GROUP BY ALL"
)

USER_ATTRIBUTE_CONFLICTS = _with(*_CG) + (
    "SELECT user_id, CAST(count(DISTINCT lower(premium_plan)) AS BIGINT) AS plans,"
    " CAST(count(DISTINCT has_credit_card) AS BIGINT) AS card_values, CAST(count(*) AS BIGINT) AS rows FROM clean_goals"
    " GROUP BY user_id HAVING count(DISTINCT lower(premium_plan)) > 1 OR count(DISTINCT has_credit_card) > 1"
)

GOAL_VERSIONS = _with(*_CG) + (
    "SELECT user_id, goal_id, CAST(count(DISTINCT created_at) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS rows,"
    " min(created_at) AS first_created, max(created_at) AS last_created, CAST(count(DISTINCT data_source) AS BIGINT) AS feeds"
    " FROM clean_goals GROUP BY ALL"
)

GOAL_KEY_VIOLATIONS = _with(*_GOALS) + (
    "SELECT user_id, goal_id, created_at, CAST(count(*) AS BIGINT) AS n FROM goals GROUP BY ALL"
    " HAVING count(*) > 1 OR user_id IS NULL OR goal_id IS NULL OR created_at IS NULL"
)


def _orphans(name: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS child_table, c.user_id, c.goal_id, c.created_at, CAST(count(*) AS BIGINT) AS n FROM {source} c"
        " WHERE c.user_id IS NOT NULL AND c.goal_id IS NOT NULL AND c.created_at IS NOT NULL AND NOT EXISTS"
        " (SELECT 1 FROM goals g WHERE g.user_id = c.user_id AND g.goal_id = c.goal_id AND g.created_at = c.created_at)"
        " GROUP BY ALL"
    )


CHILD_GOAL_ORPHANS = _with(*_GOALS, *_DP, *_CP, *_CS, *_CF, *_CSA) + " UNION ALL ".join(
    [
        _orphans("datapoints", "dp"),
        _orphans("pledges", "clean_pledges"),
        _orphans("slope_history", "clean_slope"),
        _orphans("strava_autodata", "clean_strava"),
        _orphans("fitbit_autodata", "clean_fitbit"),
    ]
)

LABEL_VOCABULARY_VIOLATIONS = _with(*_CG, *_CP, *_CF, *_CSA) + " UNION ALL ".join(
    [
        f"SELECT '{name}' AS column_name, {col} AS label, CAST(count(*) AS BIGINT) AS n FROM {src}"
        f" WHERE {col} IS NOT NULL AND lower({col}) NOT IN ({', '.join(repr(v.lower()) for v in vocab)}) GROUP BY ALL"
        for name, col, src, vocab in [
            ("premium_plan", "premium_plan", "clean_goals", [plan for plan, _ in voc.PREMIUM_PLANS]),
            ("goal_type", "goal_type", "clean_goals", voc.GOAL_TYPES),
            ("event", "event", "clean_pledges", voc.EVENTS),
            ("strava_metric", "metrics", "clean_strava", voc.STRAVA_METRICS),
            ("fitbit_metric", "metrics", "clean_fitbit", voc.FITBIT_METRICS),
        ]
    ]
    + [
        "SELECT 'activity_type' AS column_name, activity_type AS label, CAST(count(*) AS BIGINT) AS n FROM clean_strava"
        " WHERE activity_type IS NOT NULL AND activity_group IS NULL GROUP BY ALL"
    ]
)

_ENTRIES = [("premium_plan", plan) for plan, _ in voc.PREMIUM_PLANS]
_ENTRIES += [("goal_type", x) for x in voc.GOAL_TYPES] + [("event", x) for x in voc.EVENTS]
_ENTRIES += [("strava_metric", x) for x in voc.STRAVA_METRICS] + [("fitbit_metric", x) for x in voc.FITBIT_METRICS]
_ENTRIES += [("activity_type", x) for group in voc.ACTIVITY_TAXONOMY.values() for x in group]
SUGGEST_LABEL_ALIASES = (
    "SELECT column_name, label, n, entry AS suggestion, CAST(levenshtein(lower(label), lower(entry)) AS INTEGER) AS distance"
    f" FROM ({LABEL_VOCABULARY_VIOLATIONS}) JOIN (VALUES {', '.join(map(repr, _ENTRIES))}) AS entries(column_name, entry) USING (column_name)"
    " QUALIFY row_number() OVER (PARTITION BY column_name, label ORDER BY levenshtein(lower(label), lower(entry)), entry) = 1"
)

BUILD_AUTODATA_INTEGRATIONS = _with(*_CG, INTEGRATIONS) + "SELECT id, name FROM integrations"

BUILD_GOALS = _with(*_GOALS) + "SELECT * FROM goals"

STAGE_GOAL_FEEDS = _with(*_G) + "SELECT * FROM staged_goals"
STAGE_DATAPOINT_FEEDS = _with(STAGED_DATAPOINTS) + "SELECT * FROM staged_datapoints"
CLEAN_GOALS_SQL = _with(*_CG) + "SELECT * FROM clean_goals"
CLEAN_DATAPOINTS_SQL = _with(*_CD) + "SELECT * FROM clean_datapoints"
CLEAN_PLEDGES_SQL = _with(*_CP) + "SELECT * FROM clean_pledges"
CLEAN_SLOPE_HISTORY_SQL = _with(*_CS) + "SELECT * FROM clean_slope"
CLEAN_FITBIT_SQL = _with(*_CF) + "SELECT * FROM clean_fitbit"
CLEAN_STRAVA_SQL = _with(*_CSA) + "SELECT * FROM clean_strava"
STREAM_DATAPOINT_DEDUP = _with(STAGED_DATAPOINTS) + "SELECT DISTINCT * FROM staged_datapoints"

AUDIT_STAGING = " UNION ALL ".join(
    f"SELECT '{name}' AS report, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows"
    for name, sql in [
        ("goal_duplicates", GOAL_DUPLICATES),
        ("datapoint_duplicates", DATAPOINT_DUPLICATES),
        ("pledge_duplicates", PLEDGE_DUPLICATES),
        ("fitbit_duplicates", FITBIT_DUPLICATES),
        ("strava_duplicates", STRAVA_DUPLICATES),
        ("slope_history_duplicates", SLOPE_HISTORY_DUPLICATES),
        ("plan_conflicts", PLAN_CONFLICTS),
    ]
)


def _too_wide(entity: str, source: str, widths: dict[str, int]) -> list[str]:
    return [
        f"SELECT '{entity}' AS entity, '{c}' AS column_name, {c} AS bad_value, 'too_wide' AS problem,"
        f" CAST(count(*) AS BIGINT) AS n FROM {source} WHERE length({c}) > {w} GROUP BY {c}"
        for c, w in widths.items()
    ]


def _unparseable(entity: str, source: str, parsers: dict[str, tuple[str, str]]) -> list[str]:
    return [
        f"SELECT '{entity}' AS entity, '{c}' AS column_name, {c} AS bad_value, 'unparseable' AS problem,"
        f" CAST(count(*) AS BIGINT) AS n FROM {source} WHERE {c} IS NOT NULL AND NOT ({exempt}) AND {parsed} IS NULL GROUP BY {c}"
        for c, (parsed, exempt) in parsers.items()
    ]


def _child_widths(columns: list[str]) -> dict[str, int]:
    return {c: 64 if c in ("user_id", "goal_id") else 50 for c in columns}


_GOAL_TEXT = [c for c in _MAIN_GOAL if c not in ("slope", "respite_days")]

RAW_TYPE_VIOLATIONS = _with(STAGED_GOALS, STAGED_DATAPOINTS, STAGED_PLEDGES, STAGED_SLOPE, STAGED_FITBIT, STAGED_STRAVA) + " UNION ALL ".join(
    _too_wide(
        "goals", "staged_goals",
        {c: 50 if c in ("end_state", "is_archived", "goal_type", "has_no_excuses") else 255 for c in _GOAL_TEXT},
    )
    + _unparseable(
        "goals", "staged_goals",
        {
            "created_at": (utc("created_at"), "false"),
            "end_date": (utc("end_date", fraction=True), "end_date = ''"),
            "target_date": (utc("target_date"), "false"),
            "updated_at": (utc("updated_at"), "false"),
        },
    )
    + _too_wide("datapoints", "staged_datapoints", _child_widths(["user_id", "goal_id", "created_at", "logged_at", "entry_date", "data_source"]))
    + _unparseable(
        "datapoints", "staged_datapoints",
        {
            "created_at": (utc("created_at"), "false"),
            "logged_at": (zulu("logged_at"), "logged_at = ''"),
            "entry_date": (day("entry_date"), "entry_date = ''"),
        },
    )
    + _too_wide("pledges", "staged_pledges", _child_widths(["user_id", "goal_id", "created_at", "logged_at", "new_amount", "event", "data_source"]))
    + _unparseable(
        "pledges", "staged_pledges",
        {
            "created_at": (utc("created_at"), "false"),
            "logged_at": (epoch("logged_at"), "logged_at = '-'"),
            "new_amount": (money("new_amount"), "new_amount = '-'"),
        },
    )
    + _too_wide("slope_history", "staged_slope", _child_widths(["user_id", "goal_id", "created_at", "end_date", "value", "rate", "data_source"]))
    + _unparseable(
        "slope_history", "staged_slope",
        {
            "created_at": (utc("created_at"), "false"),
            "end_date": (epoch("end_date", ("-", "61200")), "end_date IN ('-', '61200')"),
            "value": (number("value"), "value = '-'"),
            "rate": (number("rate"), "rate = '-'"),
        },
    )
    + _too_wide("fitbit_autodata", "staged_fitbit", _child_widths(["user_id", "goal_id", "created_at", "metrics"]))
    + _unparseable("fitbit_autodata", "staged_fitbit", {"created_at": (utc("created_at"), "false")})
    + _too_wide("strava_autodata", "staged_strava", _child_widths(["user_id", "goal_id", "created_at", "metrics", "activity_type"]))
    + _unparseable("strava_autodata", "staged_strava", {"created_at": (utc("created_at"), "false")})
)

DERAILMENT_REVENUE = _with(*_CG, *_CP) + (
    f", lost AS (SELECT user_id, goal_id, created_at, end_date, min(coalesce(lower(premium_plan), 'free')) AS plan FROM clean_goals"
    f" WHERE completion_status = 0 AND end_date IS NOT NULL AND {_COMPLETE} GROUP BY ALL)"
    ", keys AS (SELECT DISTINCT user_id, goal_id, created_at, end_date FROM lost)"
    f", p AS (SELECT user_id, goal_id, created_at, logged_at, new_amount FROM clean_pledges"
    f" WHERE new_amount IS NOT NULL AND logged_at IS NOT NULL AND {_COMPLETE})"
    ", before AS (SELECT k.*, p.logged_at, p.new_amount FROM keys k JOIN p USING (user_id, goal_id, created_at) WHERE p.logged_at <= k.end_date)"
    ", latest AS (SELECT user_id, goal_id, created_at, end_date, max(logged_at) AS last_at FROM before GROUP BY ALL)"
    ", priced AS (SELECT b.user_id, b.goal_id, b.created_at, b.end_date, max(b.new_amount) AS charge FROM before b"
    " JOIN latest l ON b.user_id = l.user_id AND b.goal_id = l.goal_id AND b.created_at = l.created_at"
    " AND b.end_date = l.end_date AND b.logged_at = l.last_at GROUP BY ALL)"
    " SELECT CAST(date_trunc('month', l.end_date) AS DATE) AS month, l.plan, CAST(count(*) AS BIGINT) AS derailments,"
    " CAST(count(*) FILTER (WHERE p.charge IS NULL) AS BIGINT) AS unpriced,"
    " CAST(coalesce(sum(p.charge), 0) AS DECIMAL(20,2)) AS revenue"
    " FROM lost l LEFT JOIN priced p USING (user_id, goal_id, created_at, end_date) GROUP BY 1, 2"
)


_MONTHS_2019 = "months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(m))"
_FEES = "fees(id, plan, fee) AS (VALUES (1, 'beelite', 8), (2, 'planbee', 16), (3, 'infinibee', 8), (4, 'beeplus', 16), (5, 'beemium', 32))"

SUBSCRIPTION_REVENUE = _with(*_CG, _MONTHS_2019, _FEES) + """
, held AS (
  SELECT month, user_id, fees.plan, row_number() OVER (PARTITION BY month, user_id ORDER BY created_at DESC, coalesce(fee, 0) DESC, id) AS place
  FROM months JOIN clean_goals ON created_at < month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date >= month)
  LEFT JOIN fees ON lower(premium_plan) = fees.plan)
SELECT month, plan, count(user_id) AS subscribers, CAST(count(user_id) * fee AS DECIMAL(20,2)) AS revenue
FROM months CROSS JOIN fees LEFT JOIN (FROM held WHERE place = 1) USING (month, plan) GROUP BY month, plan, fee"""

SUBSCRIPTION_CHANGES = _with(*_CG, _MONTHS_2019, _FEES) + """
, spans AS (SELECT month FROM months UNION ALL SELECT DATE '2018-12-01')
, held AS (
  SELECT month, user_id, fees.plan, coalesce(fee, 0) AS fee,
    row_number() OVER (PARTITION BY month, user_id ORDER BY created_at DESC, coalesce(fee, 0) DESC, id) AS place
  FROM spans JOIN clean_goals ON created_at < month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date >= month)
  LEFT JOIN fees ON lower(premium_plan) = fees.plan)
, every AS (
  SELECT m.month, u.user_id, n.plan AS new_plan, coalesce(n.fee, 0) AS new_fee, o.plan AS old_plan, coalesce(o.fee, 0) AS old_fee
  FROM months m CROSS JOIN (SELECT DISTINCT user_id FROM clean_goals) u
  LEFT JOIN held n ON n.place = 1 AND n.user_id = u.user_id AND n.month = m.month
  LEFT JOIN held o ON o.place = 1 AND o.user_id = u.user_id AND o.month = m.month - INTERVAL 1 MONTH)
, kinds(change) AS (VALUES ('started'), ('cancelled'), ('upgraded'), ('downgraded'), ('switched'))
SELECT m.month, k.change, count(e.user_id) AS users, CAST(coalesce(sum(new_fee - old_fee), 0) AS DECIMAL(20,2)) AS revenue_change
FROM months m CROSS JOIN kinds k LEFT JOIN every e ON e.month = m.month AND CASE k.change
  WHEN 'started' THEN old_fee = 0 AND new_fee > 0 WHEN 'cancelled' THEN old_fee > 0 AND new_fee = 0
  WHEN 'upgraded' THEN old_fee > 0 AND new_fee > old_fee WHEN 'downgraded' THEN new_fee > 0 AND new_fee < old_fee
  ELSE new_fee > 0 AND new_fee = old_fee AND new_plan <> old_plan END
GROUP BY ALL"""

DERAILMENT_SURVIVAL = _with(*_GOALS) + """
, version AS (
  SELECT DISTINCT user_id, goal_id, created_at, goal_type_id, status_id, end_date,
    CASE WHEN end_date IS NULL AND status_id = 3 THEN (SELECT max(updated_at) FROM goals) ELSE end_date END AS until
  FROM goals WHERE created_at IS NOT NULL)
, aged AS (
  SELECT goal_type_id, status_id, CAST(floor((epoch(until) - epoch(created_at)) / 604800) AS INTEGER) AS week FROM version WHERE until >= created_at)
, steps AS (
  SELECT goal_type_id, week, count(*) AS derailed,
    (SELECT count(*) FROM aged a WHERE a.goal_type_id IS NOT DISTINCT FROM d.goal_type_id AND a.week >= d.week) AS at_risk
  FROM aged d WHERE status_id = 1 GROUP BY goal_type_id, week)
SELECT goal_type_id, week, at_risk, derailed,
  (SELECT product(1 - b.derailed / b.at_risk) FROM steps b WHERE b.goal_type_id IS NOT DISTINCT FROM s.goal_type_id AND b.week <= s.week) AS survival
FROM steps s"""

GOAL_ANALYSIS_TABLE = _with(*_CG, *_DP, *_CP, *_CS, *_CF, *_CSA) + f"""
, labelled AS (
  SELECT user_id, goal_id, created_at, updated_at, coalesce(lower(premium_plan), 'free') AS plan,
    CASE completion_status WHEN 0 THEN 'lost' WHEN 1 THEN 'won' ELSE 'ongoing' END AS status, end_date,
    CASE WHEN {_position("goal_type", voc.GOAL_TYPES)} IS NOT NULL THEN lower(goal_type) END AS goal_type
  FROM clean_goals WHERE {_COMPLETE})
, placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, goal_id, created_at ORDER BY updated_at DESC NULLS LAST,
    plan NULLS FIRST, status, end_date NULLS FIRST, goal_type NULLS FIRST) AS place FROM labelled)
, d AS (
  SELECT user_id, goal_id, created_at, count(*) AS entries, count(DISTINCT entry_date) AS entry_days, max(logged_at) AS last_logged FROM dp GROUP BY ALL)
, p AS (SELECT user_id, goal_id, created_at, max(new_amount) AS top_pledge FROM clean_pledges GROUP BY ALL)
, s AS (SELECT user_id, goal_id, created_at, max(end_date) AS path_end FROM clean_slope GROUP BY ALL)
, sa AS (SELECT user_id, goal_id, created_at, count(DISTINCT activity_type) AS n FROM clean_strava GROUP BY ALL)
, fa AS (SELECT user_id, goal_id, created_at, count(DISTINCT metrics) AS n FROM clean_fitbit GROUP BY ALL)
SELECT user_id, goal_id, created_at, plan, status, end_date, goal_type, coalesce(entries, 0) AS entries, coalesce(entry_days, 0) AS entry_days,
  last_logged, top_pledge, path_end, coalesce(sa.n, 0) + coalesce(fa.n, 0) AS tracked
FROM (FROM placed WHERE place = 1) LEFT JOIN d USING (user_id, goal_id, created_at) LEFT JOIN p USING (user_id, goal_id, created_at)
LEFT JOIN s USING (user_id, goal_id, created_at) LEFT JOIN sa USING (user_id, goal_id, created_at) LEFT JOIN fa USING (user_id, goal_id, created_at)"""

PLEDGE_ESCALATION = _with(*_CG, *_CP) + f"""
, goal AS (
  SELECT user_id, goal_id, created_at, min(end_date) FILTER (WHERE completion_status = 0) AS derailed_at
  FROM clean_goals WHERE {_COMPLETE} GROUP BY ALL)
, pledge AS (
  SELECT user_id, goal_id, created_at, derailed_at, logged_at, max(new_amount) AS amount
  FROM goal JOIN clean_pledges USING (user_id, goal_id, created_at)
  WHERE new_amount IS NOT NULL AND (logged_at < derailed_at OR (derailed_at IS NULL AND logged_at IS NOT NULL)) GROUP BY ALL)
, step AS (SELECT *, amount - lag(amount) OVER (PARTITION BY user_id, goal_id, created_at ORDER BY logged_at) AS rise FROM pledge)
SELECT user_id, goal_id, created_at, goal.derailed_at, count(rise) AS rises, CAST(coalesce(sum(rise), 0) AS DECIMAL(20,2)) AS total_rise
FROM goal LEFT JOIN (FROM step WHERE rise > 0) USING (user_id, goal_id, created_at) GROUP BY ALL"""

GOAL_ENTRY_GAPS = _with(*_DP) + """
, days AS (SELECT DISTINCT user_id, goal_id, created_at, entry_date FROM dp WHERE entry_date IS NOT NULL)
, gaps AS (SELECT *, lead(entry_date) OVER (PARTITION BY user_id, goal_id, created_at ORDER BY entry_date) - entry_date AS gap FROM days)
, placed AS (SELECT *, row_number() OVER (PARTITION BY user_id, goal_id, created_at ORDER BY gap DESC NULLS LAST, entry_date) AS place FROM gaps)
SELECT user_id, goal_id, created_at, CAST(gap AS INTEGER) AS longest_gap, CASE WHEN gap IS NOT NULL THEN entry_date END AS gap_start
FROM placed WHERE place = 1"""

DATAPOINT_OUTLIERS = _with(*_DP) + """
, sized AS (
  SELECT *, median(abs(CAST(value AS DOUBLE))) OVER (PARTITION BY user_id, goal_id, created_at) AS typical FROM dp WHERE value IS NOT NULL)
SELECT * FROM sized WHERE abs(CAST(value AS DOUBLE)) > 100 * greatest(typical, 1)"""

RETENTION_BY_EARLY_ENGAGEMENT = _with(*_CG, *_DP) + """
, starts AS (SELECT user_id, min(created_at) AS start FROM clean_goals WHERE created_at IS NOT NULL GROUP BY user_id)
, known AS (FROM starts WHERE start + INTERVAL 180 DAY <= (SELECT max(logged_at) FROM dp))
, users AS (
  SELECT user_id, count(DISTINCT CAST(logged_at AS DATE)) FILTER (WHERE logged_at >= start AND logged_at < start + INTERVAL 30 DAY) AS early_days,
    count(*) FILTER (WHERE logged_at >= start + INTERVAL 90 DAY AND logged_at < start + INTERVAL 180 DAY) > 0 AS retained
  FROM known LEFT JOIN dp USING (user_id) GROUP BY user_id)
SELECT CAST(early_days AS INTEGER) AS early_days, count(*) AS users, count(*) FILTER (WHERE retained) AS retained,
  count(*) FILTER (WHERE retained) / count(*) AS retention FROM users GROUP BY early_days"""

_PRICED = f"""
, lost AS (SELECT DISTINCT user_id, goal_id, created_at, end_date FROM clean_goals WHERE completion_status = 0 AND end_date IS NOT NULL AND {_COMPLETE})
, priced AS (
  SELECT l.*, (SELECT p.new_amount FROM clean_pledges p WHERE p.user_id = l.user_id AND p.goal_id = l.goal_id AND p.created_at = l.created_at
    AND p.logged_at <= l.end_date AND p.new_amount IS NOT NULL ORDER BY p.logged_at DESC, p.new_amount DESC LIMIT 1) AS amount FROM lost l)"""

RETENTION_AFTER_CHARGE = _with(*_CG, *_CP, *_DP) + _PRICED + """
, known AS (
  SELECT amount, EXISTS (FROM dp WHERE dp.user_id = priced.user_id AND logged_at > end_date AND logged_at <= end_date + INTERVAL 30 DAY) AS back
  FROM priced WHERE end_date + INTERVAL 30 DAY <= (SELECT max(logged_at) FROM dp))
SELECT amount, count(*) AS derailments, count(*) FILTER (WHERE back) AS returned, count(*) FILTER (WHERE back) / count(*) AS return_rate
FROM known GROUP BY amount"""

REVENUE_BY_ENGAGEMENT = _with(*_CG, *_CP, *_DP, _MONTHS_2019, _FEES) + _PRICED + """
, held AS (
  SELECT month, user_id, coalesce(fee, 0) AS fee, row_number() OVER (PARTITION BY month, user_id ORDER BY created_at DESC, coalesce(fee, 0) DESC, id) AS place
  FROM months JOIN clean_goals ON created_at < month + INTERVAL 1 MONTH AND (end_date IS NULL OR end_date >= month)
  LEFT JOIN fees ON lower(premium_plan) = fees.plan)
, paid AS (
  SELECT user_id, (SELECT count(DISTINCT month(logged_at)) FROM dp WHERE dp.user_id = u.user_id AND year(logged_at) = 2019) AS months_active,
    (SELECT coalesce(sum(fee), 0) FROM held WHERE place = 1 AND held.user_id = u.user_id) AS fees,
    (SELECT coalesce(sum(amount), 0) FROM priced WHERE year(end_date) = 2019 AND priced.user_id = u.user_id) AS charges
  FROM (SELECT DISTINCT user_id FROM clean_goals) u)
SELECT CAST(m AS INTEGER) AS months_active, count(user_id) AS users, CAST(coalesce(sum(fees), 0) AS DECIMAL(20,2)) AS subscription_revenue,
  CAST(coalesce(sum(charges), 0) AS DECIMAL(20,2)) AS charge_revenue, CAST(sum(fees + charges) AS DOUBLE) / nullif(count(user_id), 0) AS revenue_per_user
FROM range(13) t(m) LEFT JOIN paid ON months_active = m GROUP BY m"""

MONTHLY_PLATFORM_REPORT = _with(*_CG, *_CP, *_DP, _MONTHS_2019) + _PRICED + f"""
, newest AS (SELECT user_id, date_trunc('month', min(created_at)) AS month FROM clean_goals GROUP BY user_id)
, active AS (SELECT DISTINCT user_id, date_trunc('month', logged_at) AS month FROM dp)
, started AS (SELECT DISTINCT user_id, goal_id, created_at FROM clean_goals)
, ended AS (SELECT DISTINCT user_id, goal_id, created_at, end_date, completion_status FROM clean_goals)
, fees AS ({SUBSCRIPTION_REVENUE})
SELECT month, (SELECT count(*) FROM newest n WHERE n.month = m.month) AS new_users,
  (SELECT count(*) FROM active a WHERE a.month = m.month) AS active_users,
  (SELECT count(*) FROM active a JOIN active b USING (user_id) WHERE a.month = m.month AND b.month = m.month - INTERVAL 1 MONTH) AS returning_users,
  (SELECT count(*) FROM started s WHERE date_trunc('month', s.created_at) = m.month) AS goals_started,
  (SELECT count(*) FROM ended e WHERE date_trunc('month', e.end_date) = m.month AND completion_status = 1) AS won,
  (SELECT count(*) FROM ended e WHERE date_trunc('month', e.end_date) = m.month AND completion_status = 0) AS derailments,
  (SELECT CAST(sum(subscribers) AS BIGINT) FROM fees f WHERE f.month = m.month) AS subscribers,
  (SELECT CAST(sum(revenue) AS DECIMAL(20,2)) FROM fees f WHERE f.month = m.month) AS subscription_revenue,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM priced p WHERE date_trunc('month', p.end_date) = m.month) AS charge_revenue
FROM months m"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL returning the same rows."""
    return {
        "stage_goal_feeds": STAGE_GOAL_FEEDS,
        "stage_datapoint_feeds": STAGE_DATAPOINT_FEEDS,
        "clean_goals": CLEAN_GOALS_SQL,
        "clean_datapoints": CLEAN_DATAPOINTS_SQL,
        "clean_pledges": CLEAN_PLEDGES_SQL,
        "clean_slope_history": CLEAN_SLOPE_HISTORY_SQL,
        "clean_fitbit_autodata": CLEAN_FITBIT_SQL,
        "clean_strava_autodata": CLEAN_STRAVA_SQL,
        "goal_duplicates": GOAL_DUPLICATES,
        "datapoint_duplicates": DATAPOINT_DUPLICATES,
        "pledge_duplicates": PLEDGE_DUPLICATES,
        "fitbit_duplicates": FITBIT_DUPLICATES,
        "strava_duplicates": STRAVA_DUPLICATES,
        "slope_history_duplicates": SLOPE_HISTORY_DUPLICATES,
        "plan_conflicts": PLAN_CONFLICTS,
        "plan_conflict_counts": PLAN_CONFLICT_COUNTS,
        "audit_staging": AUDIT_STAGING,
        "cleaned_goal_key_duplicates": CLEANED_GOAL_KEY_DUPLICATES,
        "raw_repeat_profile": RAW_REPEAT_PROFILE,
        "null_marker_profile": NULL_MARKER_PROFILE,
        "timestamp_format_profile": TIMESTAMP_FORMAT_PROFILE,
        "activity_type_mapping": ACTIVITY_TYPE_MAPPING,
        "raw_type_violations": RAW_TYPE_VIOLATIONS,
        "derailment_revenue": DERAILMENT_REVENUE,
        "build_autodata_integrations": BUILD_AUTODATA_INTEGRATIONS,
        "build_goals": BUILD_GOALS,
        "goal_key_violations": GOAL_KEY_VIOLATIONS,
        "child_goal_orphans": CHILD_GOAL_ORPHANS,
        "label_vocabulary_violations": LABEL_VOCABULARY_VIOLATIONS,
        "suggest_label_aliases": SUGGEST_LABEL_ALIASES,
        "user_attribute_conflicts": USER_ATTRIBUTE_CONFLICTS,
        "goal_success_rate_by_type": GOAL_SUCCESS_RATE_BY_TYPE,
        "win_rate_by_plan": WIN_RATE_BY_PLAN,
        "derailments_by_month": DERAILMENTS_BY_MONTH,
        "premium_plan_subscribers": PREMIUM_PLAN_SUBSCRIBERS,
        "tracking_method_share": TRACKING_METHOD_SHARE,
        "datapoint_entry_hours": DATAPOINT_ENTRY_HOURS,
        "monthly_active_users": MONTHLY_ACTIVE_USERS,
        "monthly_cohort_retention": MONTHLY_COHORT_RETENTION,
        "pledge_amounts_by_event": PLEDGE_AMOUNTS_BY_EVENT,
        "strava_activity_mix": STRAVA_ACTIVITY_MIX,
        "fitbit_metric_mix": FITBIT_METRIC_MIX,
        "backdated_entries": BACKDATED_ENTRIES,
        "goal_children_counts": GOAL_CHILDREN_COUNTS,
        "goal_datapoint_stats": GOAL_DATAPOINT_STATS,
        "daily_goal_totals": DAILY_GOAL_TOTALS,
        "user_engagement": USER_ENGAGEMENT,
        "first_entry_delay": FIRST_ENTRY_DELAY,
        "goal_streaks": GOAL_STREAKS,
        "slope_rate_changes": SLOPE_RATE_CHANGES,
        "top_users_by_datapoints": TOP_USERS_BY_DATAPOINTS,
        "user_plan_spans": USER_PLAN_SPANS,
        "goal_versions": GOAL_VERSIONS,
        "subscription_revenue": SUBSCRIPTION_REVENUE,
        "subscription_changes": SUBSCRIPTION_CHANGES,
        "revenue_by_engagement": REVENUE_BY_ENGAGEMENT,
        "derailment_survival": DERAILMENT_SURVIVAL,
        "goal_analysis_table": GOAL_ANALYSIS_TABLE,
        "pledge_escalation": PLEDGE_ESCALATION,
        "goal_entry_gaps": GOAL_ENTRY_GAPS,
        "datapoint_outliers": DATAPOINT_OUTLIERS,
        "retention_by_early_engagement": RETENTION_BY_EARLY_ENGAGEMENT,
        "retention_after_charge": RETENTION_AFTER_CHARGE,
        "monthly_platform_report": MONTHLY_PLATFORM_REPORT,
        "stream_clean_datapoints": CLEAN_DATAPOINTS_SQL,
        "stream_datapoint_dedup": STREAM_DATAPOINT_DEDUP,
        "stream_daily_goal_totals": DAILY_GOAL_TOTALS,
    }
