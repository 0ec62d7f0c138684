"""Surrogate keys over several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part, so that NULL and '' never collide. The value
# is the usual sentinel of SQL surrogate-key macros, so keys equal those of
# tables built that way.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-', NULL parts replaced."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def surrogate_key_sql(*names: str) -> str:
    """SQL text of :func:`surrogate_key` over columns."""
    parts = ", ".join(f"coalesce(CAST(`{name}` AS STRING), '{NULL_PART}')" for name in names)
    return f"md5(concat_ws('-', {parts}))"
