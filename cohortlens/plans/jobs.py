"""Runnable jobs of the engagement warehouse, one function per published result.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame. Jobs that store results write below the session's shared folder and
return a reader of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import activity, features, paths, staging
from cohortlens.plans.pipeline import PERIOD_END, PERIOD_START, EngagementPipeline
from cohortlens.plans.warehouse import Warehouse
from cohortlens.session import prepare


def pipeline(spark: SparkSession, data_dir: str, **kwargs) -> EngagementPipeline:
    return EngagementPipeline(spark, data_dir, **kwargs)


# ------------------------------------------------------------------ staging


def stage_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw events, every row kept; published as the ``stage_events`` view."""
    p = pipeline(spark, data_dir)
    return Warehouse(spark, "").view(p.stage_events, "stage_events")


def stage_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged users with labels 0 and 1 only; published as the ``stage_users`` view."""
    p = pipeline(spark, data_dir)
    return Warehouse(spark, "").view(p.stage_users, "stage_users")


def stage_users_coerce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged users where any non-zero label counts as retained."""
    return pipeline(spark, data_dir, invalid_label="coerce").stage_users


def platform_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw platform value, its store and its raw row count."""
    p = pipeline(spark, data_dir)
    counts = p.raw.user_attributes.groupBy("creation_app_platform").agg(F.count(F.lit(1)).alias("raw_rows"))
    return staging.with_platform_source(counts, p.raw.platform_sources).select(
        "creation_app_platform", "creation_app_source", "raw_rows"
    )


def dedupe_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events reduced to their earliest delivery, stored as a table."""
    p = pipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "dedupe_events")
    return wh.table(staging.dedupe_events(p.raw.raw_events), "staging", "dedupe_events")


# ------------------------------------------------------------ daily activity


def daily_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and user id (known or not): total and per-type event counts."""
    p = pipeline(spark, data_dir)
    return activity.daily_event_counts(p.raw.raw_events, p.events)


def user_day_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period day of every staged user from creation on."""
    p = pipeline(spark, data_dir)
    return activity.user_day_grid(p.stage_users, PERIOD_START, PERIOD_END)


def daily_user_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily activity table, check its contract and store it by date."""
    p = pipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "daily_user_events")
    path = wh.write_daily(p.daily, p.events)
    return wh.read_daily(p.events, path)


def first_n_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first seven daily rows of each user, numbered."""
    p = pipeline(spark, data_dir)
    return features.first_n_days(p.daily, p.days)


def first_week_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-week usage features per user, stored as a table."""
    p = pipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "first_week_features")
    return wh.table(p.first_week(), "intermediate", "first_week_features")


def early_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart, stored as a table in the onboarding namespace."""
    p = pipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "early_engagement")
    return wh.table(p.engagement(), "onboarding", "early_engagement")


def dim_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, published as the catalog view ``core.dim_users``."""
    prepare(spark)
    wh = Warehouse.fresh(spark, "dim_users")
    wh.stage(data_dir)
    return wh.core_view("dim_users")


def fact_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact, published as the catalog view ``core.fact_events``."""
    prepare(spark)
    wh = Warehouse.fresh(spark, "fact_events")
    wh.stage(data_dir)
    return wh.core_view("fact_events")


def fact_daily_user_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core daily fact as a view over the stored daily table."""
    p = pipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "fact_daily_user_events")
    path = wh.write_daily(p.daily, p.events)
    return wh.view(features.fact_daily_user_events(wh.read_daily(p.events, path), p.events), "fact_daily_user_events")


def onboarding_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which users take up event types in their first week, with retention."""
    p = pipeline(spark, data_dir)
    week = features.first_n_days(activity.user_day_grid(p.stage_users, p.start, p.end), p.days).select("user_id", "reporting_date")
    staged = staging.stage_events(staging.restrict_event_text(p.raw.raw_events, p.start, p.end))
    return paths.onboarding_paths(week, staged, p.stage_users, p.events)


# ------------------------------------------------------------ reference SQL
#
# Plain DuckDB formulations of the jobs above, over the raw tables registered
# as views under their own names. They use the direct forms (a range join
# against a date table, distinct counts) so that they check the Spark plans
# independently. Times are compared as UTC instants.

EVENT_NAMES = (
    "log_in_to_app",
    "add_new_password_to_vault",
    "add_new_personal_document_to_vault",
    "add_new_payment_method_to_vault",
    "perform_autofill",
    "generate_password",
)

STAGE_EVENTS_SQL = r"""
SELECT event_id, event_name, user_id,
       CASE WHEN regexp_full_match(event_at,
                 '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
            THEN TRY_CAST(substr(event_at, 1, 10) || ' ' || substr(event_at, 12)
                          || CASE WHEN regexp_matches(event_at, '(Z|[+-]\d{2}:\d{2})$') THEN '' ELSE '+00:00' END
                          AS TIMESTAMPTZ)
       END AS event_at
FROM raw_events
"""

STAGE_USERS_SQL = r"""
SELECT u.user_id,
       CASE WHEN regexp_full_match(substr(u.user_created_on, 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(substr(u.user_created_on, 1, 10) AS DATE) END AS user_created_date,
       u.creation_app_platform,
       p.creation_app_source,
       u.user_retained_4_weeks <> 0 AS is_retained_4_weeks
FROM (SELECT DISTINCT * FROM user_attributes WHERE user_retained_4_weeks IN (0, 1)) u
LEFT JOIN platform_sources p ON p.creation_app_platform = u.creation_app_platform
"""

STAGE_USERS_COERCE_SQL = STAGE_USERS_SQL.replace(
    "WHERE user_retained_4_weeks IN (0, 1)", "WHERE user_retained_4_weeks IS NOT NULL"
)

PLATFORM_SOURCE_SQL = """
SELECT u.creation_app_platform, p.creation_app_source, CAST(count(*) AS BIGINT) AS raw_rows
FROM user_attributes u
LEFT JOIN platform_sources p ON p.creation_app_platform = u.creation_app_platform
GROUP BY 1, 2
"""


def _count_cols(prefix: str = "") -> str:
    return ",\n       ".join(
        f"CAST(count(CASE WHEN {prefix}event_name = '{e}' THEN 1 END) AS BIGINT) AS cnt_{e}_events"
        for e in EVENT_NAMES
    )


DAILY_EVENT_COUNTS_SQL = f"""
WITH se AS ({STAGE_EVENTS_SQL})
SELECT CAST(timezone('UTC', event_at) AS DATE) AS reporting_date, user_id,
       CAST(count(*) AS BIGINT) AS cnt_total_events,
       {_count_cols()}
FROM se WHERE event_at IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
"""

USER_DAY_GRID_SQL = f"""
WITH su AS ({STAGE_USERS_SQL}),
spine AS (SELECT CAST(d AS DATE) AS date_day
          FROM range(DATE '2025-03-03', DATE '2025-04-09', INTERVAL 1 DAY) t(d))
SELECT s.date_day AS reporting_date, su.user_id
FROM spine s JOIN su ON s.date_day >= su.user_created_date
"""

DAILY_USER_EVENTS_SQL = f"""
WITH grid AS ({USER_DAY_GRID_SQL}),
counts AS ({DAILY_EVENT_COUNTS_SQL})
SELECT md5(strftime(g.reporting_date, '%Y-%m-%d') || '-' || g.user_id) AS unique_key,
       g.reporting_date, g.user_id,
       CAST(coalesce(c.cnt_total_events, 0) AS BIGINT) AS cnt_total_events,
       {", ".join(f"CAST(coalesce(c.cnt_{e}_events, 0) AS BIGINT) AS cnt_{e}_events" for e in EVENT_NAMES)}
FROM grid g LEFT JOIN counts c ON c.reporting_date = g.reporting_date AND c.user_id = g.user_id
"""

FIRST_N_DAYS_SQL = f"""
SELECT * FROM (
  SELECT d.*, CAST(row_number() OVER (PARTITION BY user_id ORDER BY reporting_date) AS INTEGER)
         AS days_since_user_created
  FROM ({DAILY_USER_EVENTS_SQL}) d)
WHERE days_since_user_created <= 7
"""

FIRST_WEEK_FEATURES_SQL = f"""
SELECT user_id,
       {", ".join(
           f"bool_or(cnt_{e}_events > 0) AS has_{e}_f7d, "
           f"CAST(count(DISTINCT CASE WHEN cnt_{e}_events > 0 THEN reporting_date END) AS BIGINT) AS cnt_days_{e}_f7d, "
           f"CAST(sum(cnt_{e}_events) AS BIGINT) AS cnt_{e}_events_f7d"
           for e in EVENT_NAMES)}
FROM ({FIRST_N_DAYS_SQL}) f
GROUP BY user_id
"""

EARLY_ENGAGEMENT_SQL = f"""
SELECT f.user_id, u.is_retained_4_weeks, u.creation_app_platform, f.* EXCLUDE (user_id)
FROM ({FIRST_WEEK_FEATURES_SQL}) f
JOIN ({STAGE_USERS_SQL}) u ON u.user_id = f.user_id
"""

ONBOARDING_PATHS_SQL = f"""
WITH week AS (SELECT DISTINCT user_id, reporting_date FROM ({FIRST_N_DAYS_SQL})),
used AS (SELECT s.user_id, s.event_name, min(c.position) AS position, min(s.event_at) AS first_use
         FROM ({STAGE_EVENTS_SQL}) s
         JOIN event_catalog c ON c.event_name = s.event_name
         JOIN week w ON w.user_id = s.user_id AND w.reporting_date = CAST(timezone('UTC', s.event_at) AS DATE)
         GROUP BY s.user_id, s.event_name),
paths AS (SELECT user_id, string_agg(event_name, ' > ' ORDER BY first_use, position) AS path FROM used GROUP BY user_id)
SELECT coalesce(p.path, '') AS path, count(*) AS users,
       count(*) FILTER (WHERE e.is_retained_4_weeks) AS retained,
       count(*) FILTER (WHERE e.is_retained_4_weeks) / CAST(count(*) AS DOUBLE) AS retention_rate
FROM ({EARLY_ENGAGEMENT_SQL}) e LEFT JOIN paths p ON p.user_id = e.user_id
GROUP BY 1
"""

DIM_USERS_SQL = STAGE_USERS_SQL
FACT_EVENTS_SQL = STAGE_EVENTS_SQL
FACT_DAILY_USER_EVENTS_SQL = DAILY_USER_EVENTS_SQL

DEDUPE_EVENTS_SQL = r"""
SELECT event_id, event_name, user_id, event_at, batch_id, loaded_at FROM (
  SELECT r.event_id, r.event_name, r.user_id, s.event_at, r.batch_id, r.loaded_at,
         row_number() OVER (PARTITION BY r.event_id
                            ORDER BY r.loaded_at, r.batch_id, r.event_name NULLS LAST, r.user_id NULLS LAST,
                                     r.event_at NULLS LAST) AS rn
  FROM raw_events r POSITIONAL JOIN (""" + STAGE_EVENTS_SQL + r""") s
  WHERE r.event_id IS NOT NULL)
WHERE rn = 1
"""
