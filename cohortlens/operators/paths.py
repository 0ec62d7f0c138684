"""Onboarding paths: the order in which new users take up the tracked event types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_date


def onboarding_paths(first_days: DataFrame, staged_events: DataFrame, users: DataFrame, events: Sequence[str]) -> DataFrame:
    """Users and retention per path of first uses within the first days.

    ``first_days`` holds each user's days (user_id, reporting_date), ``users`` the
    staged users. Events shrink to one row per user, day and type before the join,
    so a path is built from at most one entry per event type. Types first used at
    the same moment stand in catalog order; a user without any has an empty path.
    """
    names = F.lit(list(events))
    by_day = (
        staged_events.where(F.col("event_name").isin(list(events)))
        .groupBy("user_id", utc_date("event_at").alias("reporting_date"), "event_name")
        .agg(F.min("event_at").alias("at"))
    )
    first_uses = by_day.join(first_days, ["user_id", "reporting_date"]).groupBy("user_id", "event_name").agg(F.min("at").alias("at"))
    step = F.struct("at", F.array_position(names, F.col("event_name")).alias("position"), "event_name")
    steps = first_uses.groupBy("user_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    paths = steps.select("user_id", F.array_join(F.col("steps.event_name"), " > ").alias("path"))
    engaged = users.join(first_days.select("user_id").distinct(), "user_id").join(paths, "user_id", "left")
    return (
        engaged.groupBy(F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.count("*").alias("users"), F.count_if("is_retained_4_weeks").alias("retained"))
        .withColumn("retention_rate", F.col("retained") / F.col("users"))
    )
