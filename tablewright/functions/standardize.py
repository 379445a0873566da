"""Column expressions that standardize exported text.

Every function takes a column (or a column name) and returns a ``Column`` built
only from Spark built-ins, so the work stays inside whole-stage code generation
and never depends on the session time zone. A value that does not have the
expected shape becomes NULL; nothing raises under ANSI mode because every
conversion is guarded by an anchored pattern and done with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text shapes accepted by the parsers, anchored at both ends.
DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION = r"\.[0-9]+"
OFFSET = r"[+-][0-9]{2}:[0-9]{2}"
# Patterns end with \z, as $ would also match before a final line end.
OFFSET_TEXT = rf"^{DATE_TIME}{OFFSET}\z"
OFFSET_TEXT_WITH_FRACTION = rf"^{DATE_TIME}({FRACTION})?{OFFSET}\z"
ZULU_TEXT = rf"^{DATE_TIME}({FRACTION})?Z\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"^[0-9]{8}\z"
EPOCH_SECONDS = r"^[0-9]+(\.[0-9]+)?\z"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Offsets in use around the world run from UTC-12:00 to UTC+14:00.
MIN_OFFSET_MINUTES = -12 * 60
MAX_OFFSET_MINUTES = 14 * 60
# Largest whole second a timestamp can hold (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECOND = 253402300799



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_boolean(c: ColumnOrName) -> Column:
    """``TRUE`` in any case is true; every other value, NULL and blank included, is false."""
    return F.coalesce(F.upper(_col(c)) == F.lit("TRUE"), F.lit(False))


def encode_cases(c: ColumnOrName, codes: Mapping[str, int], default: int) -> Column:
    """Map labels (compared ignoring case) to integer codes; anything else gives ``default``."""
    lowered = F.lower(_col(c))
    expr = None
    for label, code in codes.items():
        cond = lowered == F.lit(label.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def shift_codes(c: ColumnOrName, by: int) -> Column:
    """Move zero-based codes onto one-based dimension ids."""
    return _col(c) + F.lit(by)


def blank_to_null(c: ColumnOrName) -> Column:
    """Exactly empty text becomes NULL; whitespace is kept."""
    return F.nullif(_col(c), F.lit(""))


def markers_to_null(c: ColumnOrName, markers: Sequence[str]) -> Column:
    """Whole-value missing markers (such as ``-``) become NULL."""
    col = _col(c)
    return F.when(~col.isin(list(markers)), col)


def recode_values(c: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Replace alias labels by their canonical label; other values pass through."""
    col = _col(c)
    expr = None
    for alias, canonical in aliases.items():
        cond = col == F.lit(alias)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return col if expr is None else expr.otherwise(col)


def snake_case(c: ColumnOrName) -> Column:
    """Insert ``_`` between a lower-case letter and a following upper-case one, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), "([a-z])([A-Z])", "$1_$2"))


def classify_values(c: ColumnOrName, taxonomy: Mapping[str, Iterable[str]]) -> Column:
    """The group whose member list holds the value exactly; unlisted values and NULL give NULL."""
    col = _col(c)
    expr = None
    for group, members in taxonomy.items():
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return F.lit(None).cast("string") if expr is None else expr


def _offset_minutes(col: Column) -> Column:
    sign = F.when(F.substring(col, -6, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(col, -5, 2).try_cast("int")
    minutes = F.substring(col, -2, 2).try_cast("int")
    return sign * (hours * 60 + minutes), minutes


def offset_text_to_utc(c: ColumnOrName, allow_fraction: bool = False) -> Column:
    """``yyyy-MM-ddTHH:mm:ss±HH:MM`` local time to its UTC wall time as ``timestamp_ntz``.

    The row's own offset is subtracted, so the result does not depend on the
    session time zone (a local time in a daylight-saving gap elsewhere is kept).
    With ``allow_fraction`` a fraction of a second before the offset is accepted
    and dropped, never rounded. Impossible calendar times, offsets outside
    -12:00..+14:00 and any other text give NULL.
    """
    col = _col(c)
    pattern = OFFSET_TEXT_WITH_FRACTION if allow_fraction else OFFSET_TEXT
    local = F.substring(col, 1, 19).try_cast("timestamp_ntz")
    offset, minutes = _offset_minutes(col)
    valid = (
        col.rlike(pattern)
        & (minutes < 60)
        & offset.between(MIN_OFFSET_MINUTES, MAX_OFFSET_MINUTES)
    )
    return F.when(valid, F.timestamp_add("MINUTE", -offset, local))


def zulu_text_to_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff]Z`` (already UTC) to ``timestamp_ntz``; the fraction is dropped."""
    col = _col(c)
    return F.when(col.rlike(ZULU_TEXT), F.substring(col, 1, 19).try_cast("timestamp_ntz"))


def text_to_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` or ``yyyyMMdd`` naming a real day to a date; anything else gives NULL."""
    col = _col(c)
    compact = F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2))
    return (
        F.when(col.rlike(ISO_DATE), col.try_cast("date"))
        .when(col.rlike(COMPACT_DATE), compact.try_cast("date"))
    )


def epoch_text_to_timestamp(c: ColumnOrName, markers: Sequence[str] = ()) -> Column:
    """Unix seconds held as text (``1546300800`` or ``1546300800.75``) to a UTC ``timestamp_ntz``.

    The fraction is dropped. ``markers`` are whole values that mean "missing"
    and give NULL, as do negative numbers, other text and seconds beyond the
    timestamp range.
    """
    col = _col(c)
    seconds = F.regexp_extract(col, r"^([0-9]+)", 1).try_cast("bigint")
    valid = col.rlike(EPOCH_SECONDS) & (seconds <= F.lit(MAX_EPOCH_SECOND))
    if markers:
        valid = valid & ~col.isin(list(markers))
    return F.when(valid, F.timestamp_add("SECOND", seconds, _epoch()))


def text_to_float(c: ColumnOrName, markers: Sequence[str] = ("-",)) -> Column:
    """A plain decimal number (``-3.5``, ``12``) to a 32-bit float; markers and other text give NULL."""
    col = _col(c)
    valid = col.rlike(DECIMAL_NUMBER)
    if markers:
        valid = valid & ~col.isin(list(markers))
    return F.when(valid, col.try_cast("float"))


def text_to_money(c: ColumnOrName, markers: Sequence[str] = ("-",), precision: int = 10, scale: int = 2) -> Column:
    """An amount with at most ``scale`` decimals to ``decimal(precision, scale)``.

    Markers, blanks, other text and amounts too large for the type give NULL;
    an amount is never rounded.
    """
    col = _col(c)
    pattern = MONEY if scale == 2 else rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
    valid = col.rlike(pattern)
    if markers:
        valid = valid & ~col.isin(list(markers))
    return F.when(valid, col.try_cast(f"decimal({precision},{scale})"))
