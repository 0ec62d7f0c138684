"""First-week usage features and the published marts built on the daily table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.catalog import all_feature_columns, count_column, feature_columns
from cohortlens.operators.activity import count_events_by_day, daily_columns
from cohortlens.operators.staging import STAGE_EVENTS_COLUMNS, STAGE_USERS_COLUMNS, restrict_event_text, stage_events

POSITION = "days_since_user_created"


def first_n_days(daily: DataFrame, n: int = 7) -> DataFrame:
    """Number each user's daily rows by date (1, 2, ...) and keep the first ``n``.

    A per-user window; Spark applies the limit before the shuffle
    (``WindowGroupLimit``), and a user holds at most one row per day.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = Window.partitionBy("user_id").orderBy("reporting_date")
    return daily.withColumn(POSITION, F.row_number().over(order)).where(F.col(POSITION) <= n)


def first_week_features(daily: DataFrame, events: Sequence[str], days: int = 7) -> DataFrame:
    """Per user and catalog event, over the first ``days`` daily rows:
    used at all, days used, times used.

    Days used is a ``count_if`` on the activity flag; it equals the distinct
    count of active dates because (user, date) is unique in the daily table,
    and it avoids the ``Expand`` a distinct count would add.
    """
    return usage_features(first_n_days(daily, days), events, days)


def first_week_usage(raw_events: DataFrame, users: DataFrame, events: Sequence[str], start: dt.date, end: dt.date, days: int = 7) -> DataFrame:
    """The same features straight from the events, without the daily table.

    A user's daily rows have no gaps, so the first ``days`` of them are the days
    from sign-up, or from ``start``, on. Only days with events become rows; they
    are counted before they meet the users, so a very active user is no hot key.
    """
    first = F.greatest("user_created_date", F.lit(start))
    window = users.where(F.col("user_created_date") < F.lit(end)).select("user_id", first.alias("_first"))
    staged = stage_events(restrict_event_text(raw_events, start, end))
    counts = count_events_by_day(staged, events, drop_undated=False).withColumnRenamed("user_id", "_user")
    day = F.col("reporting_date")
    within = (day >= F.col("_first")) & (day < F.date_add("_first", days)) & (day < F.lit(end))
    used = window.join(counts, (F.col("user_id") == F.col("_user")) & within, "left")
    return usage_features(used.fillna(0, [count_column(e) for e in events]), events, days)


def usage_features(window: DataFrame, events: Sequence[str], days: int) -> DataFrame:
    """Per user: each event type used at all, days used and times used in the rows given."""
    aggs = []
    for e in events:
        has_col, days_col, events_col = feature_columns(e, days)
        active = F.col(count_column(e)) > 0
        aggs += [
            F.bool_or(active).alias(has_col),
            F.count_if(active).alias(days_col),
            F.sum(count_column(e)).alias(events_col),
        ]
    return window.groupBy("user_id").agg(*aggs)


def early_engagement(features: DataFrame, users: DataFrame, events: Sequence[str], days: int = 7) -> DataFrame:
    """One row per engaged user: label, sign-up platform and all first-week features.

    An inner join: users without daily rows and feature rows without a staged
    user drop out. Both sides are keyed by user, so the join shuffles each once.
    """
    joined = features.join(
        users.select("user_id", "is_retained_4_weeks", "creation_app_platform"), "user_id", "inner"
    )
    return joined.select(
        "user_id", "is_retained_4_weeks", "creation_app_platform", *all_feature_columns(events, days)
    )


def dim_users(users: DataFrame) -> DataFrame:
    """The core user dimension: the five staged user columns."""
    return users.select(*STAGE_USERS_COLUMNS)


def fact_events(events: DataFrame) -> DataFrame:
    """The core event fact: the four staged event columns, repeats included."""
    return events.select(*STAGE_EVENTS_COLUMNS)


def fact_daily_user_events(daily: DataFrame, events: Sequence[str]) -> DataFrame:
    """The core daily fact; its count columns follow the catalog."""
    return daily.select(*daily_columns(events))
