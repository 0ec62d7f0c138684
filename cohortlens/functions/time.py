"""Column expressions for the loader's date and time text.

All parsing is built from JVM-side functions (regular expressions and the
``try_`` casts), so it stays inside whole-stage code generation and never
raises on bad input under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text: date, a space or 'T', time, an optional fraction of
# one to six digits and an optional offset '+HH:MM', '-HH:MM' or 'Z'.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
# Parse format of the normalized text: fraction of up to six digits, offset or Z.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time_offset(text: Column | str) -> Column:
    """The offset written in an event time: 'Z', '+HH:MM', '' for none, NULL if malformed."""
    text = _as_col(text)
    return F.when(
        text.rlike(EVENT_TIME_PATTERN), F.regexp_extract(text, EVENT_TIME_PATTERN, 4)
    )


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_event_time_sql(column: str) -> str:
    """SQL text of :func:`parse_event_time` over ``column``, for SQL views."""
    iso = f"concat(substring({column}, 1, 10), 'T', substring({column}, 12, 64))"
    zoned = (
        f"CASE WHEN {column} RLIKE {_sql_literal(OFFSET_SUFFIX)} THEN {iso} ELSE concat({iso}, 'Z') END"
    )
    parsed = f"try_to_timestamp({zoned}, {_sql_literal(EVENT_TIME_FORMAT)})"
    return f"CASE WHEN {column} RLIKE {_sql_literal(EVENT_TIME_PATTERN)} THEN {parsed} END"


def parse_event_time(text: str = "event_at") -> Column:
    """Parse loader event time text into a UTC timestamp; NULL when it does not parse.

    The wall time minus its offset gives the instant; text without an offset is
    already UTC. Impossible dates or times (30 February, hour 25) give NULL.
    One pattern check, then a single strict parse of the text with the
    separator normalized to 'T' and 'Z' appended when no offset is written.
    """
    return F.expr(parse_event_time_sql(f"`{text}`"))


def parse_date_prefix_sql(column: str) -> str:
    """SQL text of :func:`parse_date_prefix` over ``column``."""
    head = f"substring({column}, 1, 10)"
    return f"CASE WHEN {head} RLIKE {_sql_literal(DATE_PATTERN)} THEN try_to_date({head}, 'yyyy-MM-dd') END"


def parse_date_prefix(text: str = "user_created_on") -> Column:
    """Date in the first ten characters when they form a valid YYYY-MM-DD, else NULL."""
    return F.expr(parse_date_prefix_sql(f"`{text}`"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_as_col(ts))


def wall_text_window(text: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """A pushdown-friendly superset filter on raw event time text.

    Offsets shift the wall-clock date by at most one day from the UTC date, so
    any event whose UTC date lies in ``[start, end)`` has text between
    ``start - 1 day`` and ``end + 1 day``. A plain string comparison on the raw
    column reaches the Parquet scan as a pushed filter and skips row groups.
    """
    text = _as_col(text)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (text >= F.lit((start - dt.timedelta(days=1)).isoformat()))
    if end is not None:
        cond = cond & (text < F.lit((end + dt.timedelta(days=1)).isoformat()))
    return cond
