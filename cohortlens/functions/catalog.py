"""The event catalog: the ordered list of tracked event types.

The catalog generates columns (one count per event type), so its names must be
known when the plan is built. It is metadata: every entry becomes a column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_names(catalog: DataFrame, tracked_before: dt.date | None = None) -> list[str]:
    """Event names in position order, optionally only those tracked before a date."""
    df = catalog
    if tracked_before is not None:
        df = df.where(F.col("tracked_from") < F.lit(tracked_before))
    rows = df.select("position", "event_name").collect()
    return [r["event_name"] for r in sorted(rows, key=lambda r: (r["position"], r["event_name"]))]


def count_column(event: str) -> str:
    """Daily count column of an event type."""
    return f"cnt_{event}_events"


def feature_columns(event: str, days: int = 7) -> list[str]:
    """First-window feature columns of an event type: used, days used, times used."""
    return [f"has_{event}_f{days}d", f"cnt_days_{event}_f{days}d", f"cnt_{event}_events_f{days}d"]


def all_feature_columns(events: Sequence[str], days: int = 7) -> list[str]:
    return [c for e in events for c in feature_columns(e, days)]
