"""Profiles of the raw inputs: the defects that staging keeps and checks expose.

Each report is one grouped aggregation over the raw or staged rows; names and
ids are compared byte for byte.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.time import event_time_offset, parse_event_time, utc_date
from cohortlens.operators.usage import ratio


def label_distribution(user_attributes: DataFrame) -> DataFrame:
    """Raw rows and distinct users per raw label value, NULL included."""
    return user_attributes.groupBy("user_retained_4_weeks").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("user_id").alias("users")
    )


def duplicate_event_ids(staged: DataFrame) -> DataFrame:
    """Event ids on two or more staged rows, with their row counts."""
    return (
        staged.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def disallowed_event_names(staged: DataFrame, events: Sequence[str]) -> DataFrame:
    """Non-NULL event names that are not exactly a catalog name, with row counts."""
    return (
        staged.where(F.col("event_name").isNotNull() & ~F.col("event_name").isin(*events))
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unknown_event_names(raw_events: DataFrame, events: Sequence[str]) -> DataFrame:
    """Raw names outside the catalog (NULL included) with the catalog name each matches
    after trimming all white space and lower-casing."""
    outside = raw_events.where(F.col("event_name").isNull() | ~F.col("event_name").isin(*events))
    counts = outside.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    cleaned = F.lower(F.regexp_replace("event_name", r"^[\s\x0B]+|[\s\x0B]+$", ""))
    match = F.lit(None).cast("string")
    for e in reversed(list(events)):
        match = F.when(cleaned == F.lit(e), F.lit(e)).otherwise(match)
    return counts.select("event_name", "events", "users", match.alias("cleaned_match"))


def event_time_offsets(raw_events: DataFrame) -> DataFrame:
    """Rows and share per written offset: 'invalid', 'Z', 'none' or the offset text."""
    parsed = parse_event_time("event_at")
    offset = event_time_offset("event_at")
    group = (
        F.when(parsed.isNull(), F.lit("invalid"))
        .when(offset == "", F.lit("none"))
        .otherwise(offset)
    )
    counts = raw_events.groupBy(group.alias("offset_text")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("offset_text", "rows", ratio(F.col("rows"), total).alias("share"))


def batch_redelivery_report(raw_events: DataFrame) -> DataFrame:
    """Event ids on more than one raw row: deliveries, batches, load times, same content."""
    content = F.struct(
        F.col("event_name"), F.col("user_id"), F.col("event_at")
    )
    per_id = raw_events.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
    )
    return per_id.where(F.col("deliveries") > 1).select(
        "event_id",
        "deliveries",
        "batches",
        "first_loaded_at",
        "last_loaded_at",
        F.col("lo").eqNullSafe(F.col("hi")).alias("same_content"),
    )


def late_arrival_profile(raw_events: DataFrame) -> DataFrame:
    """Rows per UTC event day and load-lag bucket."""
    at = parse_event_time("event_at")
    lag_hours = (F.unix_micros("loaded_at") - F.unix_micros(at)) / 3.6e9
    bucket = (
        F.when(lag_hours < 0, F.lit("negative"))
        .when(lag_hours < 6, F.lit("under_6h"))
        .when(lag_hours < 48, F.lit("6h_to_48h"))
        .when(lag_hours < 96, F.lit("2d_to_4d"))
        .otherwise(F.lit("over_4d"))
    )
    return (
        raw_events.where(at.isNotNull())
        .groupBy(utc_date(at).alias("event_day"), bucket.alias("lag_bucket"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_events_report(raw_events: DataFrame, users: DataFrame) -> DataFrame:
    """User ids in the event log that match no staged user, with events and first time.

    Events are aggregated per user id first, so only one row per id meets the
    joins with the staged ids.
    """
    per_id = raw_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(parse_event_time("event_at")).alias("first_event_at"),
    )
    ids = users.select("user_id").distinct()
    orphans = per_id.join(ids, "user_id", "left_anti")
    lowered = ids.select(F.col("user_id").alias("staged_id"), F.lit(True).alias("case_variant"))
    return orphans.join(lowered, F.lower(orphans["user_id"]) == lowered["staged_id"], "left").select(
        "user_id", "events", "first_event_at", F.coalesce("case_variant", F.lit(False)).alias("case_variant")
    )


def late_events_beyond_lookback(
    raw_events: DataFrame,
    start: dt.date,
    end: dt.date,
    lookback_days: int = 2,
    run_hour: int = 6,
) -> DataFrame:
    """Raw rows loaded after the last daily run that recomputes their event day.

    A day ``d`` is recomputed for the last time by the run of day
    ``min(d + lookback + 2, end)`` at ``run_hour`` UTC.
    """
    at = parse_event_time("event_at")
    day = utc_date(at)
    last_day = F.least(F.date_add(day, lookback_days + 2), F.lit(end))
    last_run = F.timestamp_add("HOUR", F.lit(run_hour), last_day.cast("timestamp"))
    return (
        raw_events.select("event_id", "user_id", "loaded_at", day.alias("event_day"), last_run.alias("last_run"))
        .where(
            F.col("event_day").isNotNull()
            & (F.col("event_day") >= F.lit(start))
            & (F.col("event_day") < F.lit(end))
            & (F.col("loaded_at") > F.col("last_run"))
        )
        .select(
            "event_id",
            "user_id",
            "event_day",
            "loaded_at",
            F.datediff(utc_date("loaded_at"), F.col("event_day")).cast("int").alias("days_late"),
        )
    )
