"""Approximate reports with bounded memory per group.

Distinct counts use HyperLogLog++ sketches and quantiles use the Greenwald-
Khanna summaries behind ``percentile_approx``; both merge partial sketches
from every task, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.time import utc_date

# Relative standard deviation of the distinct-count sketch (about 1 %).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_users(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct user ids per UTC event date."""
    return (
        staged.where(F.col("event_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(utc_date("event_at").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def approx_events_per_user_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per reporting date: active users (exact) and p50, p90, p99 of their daily events."""
    q = F.percentile_approx("cnt_total_events", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.where(F.col("cnt_total_events") > 0)
        .groupBy("reporting_date")
        .agg(F.count(F.lit(1)).alias("active_users"), q.alias("q"))
        .select(
            "reporting_date",
            "active_users",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_users(raw_events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users with at least ``min_share`` of all rows, with their counts and shares.

    Counts are folded per user inside each task before the shuffle, so a hot
    account costs one partial count per task. The total row count is a single
    scalar aggregate that fixes the threshold.
    """
    total = raw_events.count()
    per_user = raw_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("approx_events")
    )
    return per_user.where(F.col("approx_events") >= F.lit(min_share * total)).select(
        "user_id",
        "approx_events",
        (F.col("approx_events") / F.lit(float(total) if total else None)).alias("share"),
    )
