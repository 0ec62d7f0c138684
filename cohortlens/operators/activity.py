"""The gap-free daily activity table: one row per user per day from creation on.

Plan shape, chosen for scale:

* events are pre-filtered on their raw time text (pushed to the scan), typed,
  and aggregated per (date, user) with one conditional count per catalog
  event, so the shuffle carries partial counts, not events; a hot account is
  folded map-side;
* the counts of a user are gathered in one array and joined to the users, so
  the join moves one row per user, not one per user and day;
* only then the days are generated per user with ``explode(sequence(...))``,
  inside the task, and filled from the array or with zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.catalog import count_column
from cohortlens.functions.keys import surrogate_key, surrogate_key_sql
from cohortlens.functions.time import utc_date
from cohortlens.operators.staging import restrict_event_text, stage_events

DAILY_KEY = "unique_key"
# The key of a stored row, see ``without_derived_keys``.
STORED_KEY_SQL = f"coalesce(`{DAILY_KEY}`, {surrogate_key_sql('reporting_date', 'user_id')})"


def daily_columns(events: Sequence[str]) -> list[str]:
    """Column order of the daily table for a catalog."""
    return ["unique_key", "reporting_date", "user_id", "cnt_total_events"] + [
        count_column(e) for e in events
    ]


def without_derived_keys(daily: DataFrame) -> DataFrame:
    """The daily table as it is moved and stored: keys are NULL where date and user give them.

    A key is a digest, which does not compress, and would take half of the space of a row.
    """
    derived = surrogate_key("reporting_date", "user_id")
    return daily.withColumn(DAILY_KEY, F.when(~F.col(DAILY_KEY).eqNullSafe(derived), F.col(DAILY_KEY)))


def with_derived_keys(stored: DataFrame) -> DataFrame:
    """The daily table with all keys again."""
    return stored.withColumn(DAILY_KEY, F.expr(STORED_KEY_SQL))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day of ``[start, end)``."""
    days = max((end - start).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def user_day_grid(users: DataFrame, start: dt.date, end: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every day of ``[start, end)`` on or after each user's creation date.

    Users without a date, or created on or after the end, get no rows. Rows are
    generated inside each task; nothing is broadcast or cross-joined. ``keep``
    names further columns of the user to carry along.
    """
    first = F.greatest(F.col("user_created_date"), F.lit(start))
    return users.where(
        F.col("user_created_date").isNotNull() & (F.col("user_created_date") < F.lit(end))
    ).select(
        F.explode(F.sequence(first, F.lit(end - dt.timedelta(days=1)))).alias("reporting_date"),
        "user_id",
        *keep,
    )


def count_events_by_day(staged: DataFrame, events: Sequence[str], drop_undated: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (UTC date, user): all events and one count per catalog name.

    ``by`` names further columns of ``staged`` to count apart.

    With ``drop_undated=False`` rows whose time did not parse are kept as one
    group per user with a NULL date, for callers that drop them by a join.
    """
    counts = [F.count(F.lit(1)).alias("cnt_total_events")] + [
        F.count_if(F.col("event_name") == F.lit(e)).alias(count_column(e)) for e in events
    ]
    rows = staged.where(F.col("user_id").isNotNull())
    if drop_undated:
        rows = rows.where(F.col("event_at").isNotNull())
    return rows.groupBy(utc_date("event_at").alias("reporting_date"), "user_id", *by).agg(*counts)


def daily_event_counts(
    raw_events: DataFrame,
    events: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Daily counts per (date, user) before gap filling, optionally within ``[start, end)``."""
    staged = stage_events(restrict_event_text(raw_events, start, end))
    if start is not None:
        staged = staged.where(utc_date("event_at") >= F.lit(start))
    if end is not None:
        staged = staged.where(utc_date("event_at") < F.lit(end))
    return count_events_by_day(staged, events)


def daily_user_events(
    raw_events: DataFrame,
    users: DataFrame,
    events: Sequence[str],
    start: dt.date,
    end: dt.date,
    grid_from: dt.date | None = None,
) -> DataFrame:
    """The daily activity table for ``[start, end)``.

    ``grid_from`` (an incremental cutoff) restricts both the grid and the
    counted events to dates on or after it, so an incremental run neither
    generates nor aggregates older days.
    """
    low = max(start, grid_from) if grid_from is not None else start
    # Only the pushed-down text window limits the events here. The grid holds
    # in-range dates only, so filling it leaves out counts of other dates and of
    # unparsed times; filtering on the parsed time before the aggregate would
    # evaluate the parse once per predicate instead of once per event.
    staged = stage_events(restrict_event_text(raw_events, low, end))
    return fill_days(count_events_by_day(staged, events, drop_undated=False), users, events, low, end)


def fill_days(counts: DataFrame, users: DataFrame, events: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Daily rows of every user for ``[start, end)`` from per-day counts; days without events count 0."""
    return expand_days(with_active_days(counts, users), events, start, end)


def with_active_days(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Users with their per-day counts in one array ``days``; NULL for users without events.

    Columns of ``counts`` other than user_id become the fields of its entries.
    """
    entry = F.struct(*[c for c in counts.columns if c != "user_id"])
    days = counts.groupBy("user_id").agg(F.collect_list(F.when(F.col("reporting_date").isNotNull(), entry)).alias("days"))
    return users.select("user_id", "user_created_date").join(days, "user_id", "left")


def expand_days(users: DataFrame, events: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Daily rows for ``[start, end)`` from users with their active ``days``, at most one entry a day."""
    counts = ["cnt_total_events"] + [count_column(e) for e in events]
    by_day = F.expr(f"map_from_entries(transform(days, d -> struct(d.reporting_date, struct({', '.join(f'd.`{c}`' for c in counts)}))))")
    grid = user_day_grid(users.withColumn("by_day", by_day), start, end, keep=("by_day",))
    of_day = F.try_element_at("by_day", F.col("reporting_date"))
    return grid.select(
        surrogate_key("reporting_date", "user_id").alias(DAILY_KEY),
        "reporting_date",
        "user_id",
        *[F.coalesce(of_day.getField(c), F.lit(0).cast("bigint")).alias(c) for c in counts],
    )
