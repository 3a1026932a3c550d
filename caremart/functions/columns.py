"""Column expressions for cleaning and typing extract values.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python in the data path and
behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Texts accepted as booleans, in any letter case.
TRUE_TEXTS = ["true", "t", "yes", "y", "on", "1"]
FALSE_TEXTS = ["false", "f", "no", "n", "off", "0"]


def clean_trim(c: ColumnOrName) -> Column:
    """Strip outer spaces only; tabs and other white space stay."""
    return F.trim(_c(c))


def clean_lower(c: ColumnOrName) -> Column:
    """Trim outer spaces, then lower-case."""
    return F.lower(F.trim(_c(c)))


def text_to_boolean(c: ColumnOrName) -> Column:
    """Map boolean texts to true/false; NULL and any other text give NULL."""
    low = F.lower(_c(c))
    return F.when(low.isin(TRUE_TEXTS), F.lit(True)).when(low.isin(FALSE_TEXTS), F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def is_boolean_text(c: ColumnOrName) -> Column:
    """False only for non-NULL text that is in neither boolean list."""
    col = _c(c)
    return col.isNull() | F.lower(col).isin(TRUE_TEXTS + FALSE_TEXTS)


def coerce_boolean(c: ColumnOrName, dtype: T.DataType | None = None, strict: bool = True) -> Column:
    """Coerce a flag to boolean.

    Text uses the boolean lists above; a number is true unless zero; NULL stays
    NULL.  With ``strict`` other text fails the job from inside the plan,
    otherwise it becomes NULL.
    """
    col = _c(c)
    if dtype is None or isinstance(dtype, T.StringType):
        value = text_to_boolean(col)
        if strict:
            return F.when(is_boolean_text(col), value).otherwise(
                F.raise_error(F.concat(F.lit("not a boolean text: "), col)).cast("boolean")
            )
        return value
    if isinstance(dtype, T.BooleanType):
        return col
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col != 0)


def flag_priority(c: ColumnOrName) -> Column:
    """1 for true; 0 for false and NULL alike."""
    return F.when(_c(c), F.lit(1)).otherwise(F.lit(0))


def render_timestamp_text(c: ColumnOrName) -> Column:
    """Render a wall-clock time as 'YYYY-MM-DD HH:MM:SS.mmm' (fraction truncated).

    The text comes from the cast, which shifts no ``timestamp_ntz`` to the session's zone."""
    parts = F.split(_c(c).cast("string"), r"\.")
    return F.concat(parts[0], F.lit("."), F.rpad(F.substring(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), 1, 3), 3, "0"))


def render_text(c: ColumnOrName, dtype: T.DataType | None = None) -> Column:
    """Text stays text; a timestamp is rendered with millisecond precision."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return render_timestamp_text(c)
    return _c(c).cast("string")


# Accepted text layouts of a wall-clock time: ISO date with optional clock time
# ('T' or space separator, optional fraction) and optional trailing zone offset,
# all-digit epoch seconds, and US 'MM/DD/YYYY' dates.
_ISO_TIME = r"^(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
_US_DATE = r"^(\d{2})/(\d{2})/(\d{4})\z"
_EPOCH = r"^\d+\z"
# The last second that fits a timestamp, which counts microseconds in 64 bits.
_LAST_SECOND = 2**63 // 10**6 - 1
_EPOCH_ZERO = "1970-01-01 00:00:00"


def parse_text_timestamp(c: ColumnOrName) -> Column:
    """Parse text to a wall-clock ``timestamp_ntz``; bad input gives NULL.

    A trailing offset is dropped and the written clock time kept; all-digit
    text is epoch seconds on the UTC clock; 'MM/DD/YYYY' is that day's
    midnight.  Text with outer spaces does not parse.  Nothing depends on the
    session time zone.
    """
    s = _c(c)
    iso = F.regexp_replace(s, _ISO_TIME, "$1")
    seconds = s.try_cast("bigint")
    seconds = F.when(seconds <= _LAST_SECOND, seconds)
    epoch = F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_ZERO).cast("timestamp_ntz"))
    us = F.regexp_replace(s, _US_DATE, "$3-$1-$2")
    return (
        F.when(s.rlike(_EPOCH), epoch)
        .when(s.rlike(_US_DATE), us.try_cast("timestamp_ntz"))
        .when(s.rlike(_ISO_TIME), iso.try_cast("timestamp_ntz"))
    )


# Characters kept by name normalization: letters, marks, digits and white space.
_NOT_NAME_CHAR = r"(?U)[^\p{L}\p{M}\p{Nd}\s]"


def normalize_name(c: ColumnOrName) -> Column:
    """Matching form of a person's name.

    Lower-case; delete every character that is not a letter, mark, digit or
    white space; collapse white-space runs (tabs included) to one space; trim.
    Accents and digits stay, NULL stays NULL.
    """
    s = F.lower(_c(c))
    s = F.regexp_replace(s, _NOT_NAME_CHAR, "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def concat_key(*parts: ColumnOrName) -> Column:
    """Dotted upper-case key; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("."))
        cols.append(F.upper(_c(p)))
    return F.concat(*cols)


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time given as a datetime,
    a date, ISO text or a Column.  Python datetimes are passed as text, so the
    value never goes through the session or process time zone."""
    import datetime as dt

    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_c(c), "month")


def week_start_monday(c: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    d = F.to_date(_c(c))
    return F.date_sub(d, F.weekday(d))
