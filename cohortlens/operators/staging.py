"""Staging: typed, renamed copies of the raw event and user tables.

Staging keeps every event row (repeats included) so that the quality checks
downstream can see the defects; it only types the values. Users are filtered on
their retention label, in one of two modes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.time import parse_date_prefix, parse_event_time, wall_text_window

STAGE_EVENTS_COLUMNS = ["event_id", "event_name", "user_id", "event_at"]
STAGE_USERS_COLUMNS = [
    "user_id",
    "user_created_date",
    "creation_app_platform",
    "creation_app_source",
    "is_retained_4_weeks",
]
# Of several deliveries of an event the first by these columns counts, NULL last.
DELIVERY_ORDER = ("loaded_at", "batch_id", "event_name", "user_id", "raw_event_at")


def restrict_event_text(raw_events: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Drop raw rows whose event time text cannot fall in ``[start, end)`` UTC.

    A superset filter on the raw string; it is pushed to the Parquet scan.
    """
    if start is None and end is None:
        return raw_events
    return raw_events.where(wall_text_window("event_at", start, end))


def stage_events(raw_events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw events: ids and names unchanged, ``event_at`` as a UTC timestamp.

    ``keep`` names extra raw columns (such as ``loaded_at``) to carry along.
    """
    return raw_events.select(
        "event_id",
        "event_name",
        "user_id",
        parse_event_time("event_at").alias("event_at"),
        *keep,
    )


def platform_source_lookup(platform_sources: DataFrame) -> DataFrame:
    """Platform to store map, one row per platform."""
    return platform_sources.select("creation_app_platform", "creation_app_source").dropDuplicates(["creation_app_platform"])


def with_platform_source(users: DataFrame, platform_sources: DataFrame) -> DataFrame:
    """Add ``creation_app_source``: exact, case-sensitive match of the platform, else NULL."""
    return users.join(platform_source_lookup(platform_sources), "creation_app_platform", "left")


def stage_users(
    user_attributes: DataFrame, platform_sources: DataFrame, invalid_label: str = "drop"
) -> DataFrame:
    """Stage the user table.

    ``invalid_label="drop"`` keeps labels 0 and 1 only. ``"coerce"`` keeps every
    non-NULL label and treats any non-zero value as retained, as a numeric to
    boolean cast does. Exact repeated raw rows count once.
    """
    if invalid_label not in ("drop", "coerce"):
        raise ValueError("invalid_label must be 'drop' or 'coerce'")
    label = F.col("user_retained_4_weeks")
    keep = label.isin(0, 1) if invalid_label == "drop" else label.isNotNull()
    users = user_attributes.where(keep).distinct()
    staged = with_platform_source(users, platform_sources)
    return staged.select(
        "user_id",
        parse_date_prefix("user_created_on").alias("user_created_date"),
        "creation_app_platform",
        "creation_app_source",
        (label != 0).alias("is_retained_4_weeks"),
    )


def dedupe_events(raw_events: DataFrame) -> DataFrame:
    """One staged row per ``event_id``: the earliest delivery.

    Ties on ``loaded_at`` go to the smallest ``batch_id``, then the smallest
    name, user and raw time text, NULL last. Uses a per-key window; a key has
    only a handful of deliveries, so no task holds a large group.
    """
    order = Window.partitionBy("event_id").orderBy(*(F.col(c).asc_nulls_last() for c in DELIVERY_ORDER))
    staged = raw_events.select(
        "event_id",
        "event_name",
        "user_id",
        parse_event_time("event_at").alias("event_at"),
        "batch_id",
        "loaded_at",
        F.col("event_at").alias("raw_event_at"),
    )
    return (
        staged.where(F.col("event_id").isNotNull())
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("event_id", "event_name", "user_id", "event_at", "batch_id", "loaded_at")
    )


VALIDATION_RULES = ("bad_event_at", "unknown_event_name", "null_user_id", "unknown_user")


def validate_raw_events(raw_events: DataFrame, catalog_names: list[str], users: DataFrame) -> DataFrame:
    """Every raw row with the list of staging rules it breaks (empty list when valid).

    Rules, in order: time that does not parse, name outside the catalog, no
    user, user that is not staged. The user check is a left join on the staged
    user ids; the known-id side is deduplicated first. Tasks keep these ids in
    memory, not the events, of which one user may have very many.
    """
    known = users.select(F.col("user_id").alias("_known_id"), F.lit(True).alias("_is_known")).distinct().hint("shuffle_hash")
    joined = raw_events.join(known, raw_events["user_id"] == known["_known_id"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(parse_event_time("event_at").isNull(), F.lit("bad_event_at")),
            F.when(
                F.col("event_name").isNull() | ~F.col("event_name").isin(*catalog_names),
                F.lit("unknown_event_name"),
            ),
            F.when(F.col("user_id").isNull(), F.lit("null_user_id")),
            F.when(F.col("user_id").isNotNull() & F.col("_is_known").isNull(), F.lit("unknown_user")),
        )
    )
    return joined.select(
        "event_id", "event_name", "user_id", "event_at", "batch_id", "loaded_at", reasons.alias("reasons")
    )
