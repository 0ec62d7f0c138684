"""Report jobs: usage analytics, raw-data profiles, checks and approximations.

Each job takes a session and the folder of raw tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.catalog import all_feature_columns, feature_columns
from cohortlens.functions.time import parse_date_prefix
from cohortlens.operators import activity, approx, profiles, quality, staging, usage
from cohortlens.operators.features import dim_users, fact_daily_user_events, fact_events
from cohortlens.plans.jobs import (
    DAILY_USER_EVENTS_SQL,
    EARLY_ENGAGEMENT_SQL,
    EVENT_NAMES,
    STAGE_EVENTS_SQL,
    STAGE_USERS_SQL,
)
from cohortlens.plans.pipeline import PERIOD_END, PERIOD_START, EngagementPipeline
from cohortlens.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# The reference day for "days since last active": the last day of the period.
LAST_PERIOD_DAY = PERIOD_END - dt.timedelta(days=1)
# Cohorts whose first week lies wholly inside the period.
FUNNEL_COHORT_END = PERIOD_END - dt.timedelta(days=6)
# Onboarding steps in order: name and the catalog event whose first-week use reaches it.
ONBOARDING_STEPS = (
    ("created", None),
    ("logged_in", "log_in_to_app"),
    ("added_password", "add_new_password_to_vault"),
    ("used_autofill", "perform_autofill"),
)
# Times at which the two sources are graded.
EVENTS_FRESHNESS_AS_OF = dt.datetime(2025, 4, 8, 12, 0, tzinfo=dt.timezone.utc)
USERS_FRESHNESS_AS_OF = dt.datetime(2025, 4, 12, 12, 0, tzinfo=dt.timezone.utc)


def _p(spark: SparkSession, data_dir: str) -> EngagementPipeline:
    return EngagementPipeline(spark, data_dir)


# ------------------------------------------------------------ usage reports


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_active_users(_p(spark, data_dir).daily)


def rolling_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.rolling_active_users(_p(spark, data_dir).daily, PERIOD_START, PERIOD_END)


def cohort_retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.cohort_retention_curve(p.daily, p.stage_users, PERIOD_START, PERIOD_END)


def weekly_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.weekly_cohort_retention(p.daily, p.stage_users, PERIOD_START, PERIOD_END)


def user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.user_sessions(usage.known_user_events(p.stage_events, p.stage_users))


def session_stats_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.session_stats_daily(user_sessions_job(spark, data_dir), PERIOD_START, PERIOD_END)


def session_stats_by_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.session_stats_by_platform(user_sessions_job(spark, data_dir), p.stage_users, PERIOD_START, PERIOD_END)


def hourly_event_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.hourly_event_volume(p.stage_events, p.events)


def event_mix_by_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.event_mix_by_platform(p.daily, p.stage_users, p.events)


def top_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    staged = staging.stage_events(staging.restrict_event_text(p.raw.raw_events, PERIOD_START, PERIOD_END))
    return usage.top_active_users(usage.known_user_events(staged, p.stage_users), PERIOD_START, PERIOD_END)


def user_first_last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.user_first_last_seen(usage.known_user_events(p.stage_events, p.stage_users))


def activity_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.activity_streaks(_p(spark, data_dir).daily)


def inactivity_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.inactivity_gaps(_p(spark, data_dir).daily, LAST_PERIOD_DAY)


def lifecycle_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.lifecycle_states(_p(spark, data_dir).daily)


def time_to_first_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.time_to_first_event(p.stage_events, p.stage_users, p.events)


def onboarding_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    steps = [(name, None if e is None else feature_columns(e, p.days)[0]) for name, e in ONBOARDING_STEPS]
    return usage.onboarding_funnel(p.engagement(), p.stage_users, steps, PERIOD_START, FUNNEL_COHORT_END)


def event_type_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.event_type_adoption(p.engagement(), p.events, p.days)


def retention_by_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.retention_by_platform(p.engagement(), p.stage_users)


def retention_by_cohort_week_platform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.retention_by_cohort_week_platform(p.engagement(), p.stage_users)


def retention_by_first_week_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    login_days = feature_columns(p.events[0], p.days)[1]
    return usage.retention_by_activity_days(p.engagement(), login_days, "login_days")


def cohort_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return usage.cohort_profile(p.engagement(), all_feature_columns(p.events, p.days))


def feature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    cols = all_feature_columns(p.events, p.days) + ["is_retained_4_weeks"]
    return usage.feature_correlation(p.engagement(), cols)


# --------------------------------------------------------------- profiles


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.label_distribution(_p(spark, data_dir).raw.user_attributes)


def duplicate_event_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duplicate_event_ids(_p(spark, data_dir).stage_events)


def disallowed_event_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return profiles.disallowed_event_names(p.stage_events, p.events)


def unknown_event_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return profiles.unknown_event_names(p.raw.raw_events, p.events)


def event_time_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.event_time_offsets(_p(spark, data_dir).raw.raw_events)


def batch_redelivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.batch_redelivery_report(_p(spark, data_dir).raw.raw_events)


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_arrival_profile(_p(spark, data_dir).raw.raw_events)


def orphan_events_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return profiles.orphan_events_report(p.raw.raw_events, p.stage_users)


def late_events_beyond_lookback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    raw = staging.restrict_event_text(p.raw.raw_events, PERIOD_START, PERIOD_END)
    return profiles.late_events_beyond_lookback(raw, PERIOD_START, PERIOD_END)


def validate_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw rows with every broken staging rule."""
    p = _p(spark, data_dir)
    checked = staging.validate_raw_events(p.raw.raw_events, p.events, p.stage_users)
    wh = Warehouse.fresh(spark, "validate_raw_events")
    stored = wh.table(checked, "staging", "checked_raw_events")
    quarantined = stored.where(F.size("reasons") > 0)
    valid = stored.where(F.size("reasons") == 0).drop("reasons")
    published = wh.table(quarantined, "staging", "quarantined_events")
    wh.table(staging.stage_events(valid, keep=("batch_id", "loaded_at")), "staging", "valid_events")
    n_valid, n_quarantined = valid.count(), quarantined.count()
    log.info("%d valid and %d quarantined rows", n_valid, n_quarantined)
    counts = spark.createDataFrame([(n_valid, n_quarantined)], "valid_rows long, quarantined_rows long")
    wh.table(counts, "staging", "validation_counts")
    return published


# ------------------------------------------------------------------ checks


def models(p: EngagementPipeline, daily: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every checked model of one build, as lazy DataFrames; ``daily`` is a stored daily table."""
    daily = p.daily if daily is None else daily
    return {
        "stage_events": p.stage_events,
        "stage_users": p.stage_users,
        "date_spine": activity.date_spine(p.spark, p.start, p.end),
        "daily_user_events": daily,
        "first_week_features": p.first_week(daily),
        "early_engagement": p.engagement(daily),
        "dim_users": dim_users(p.stage_users),
        "fact_events": fact_events(p.stage_events),
        "fact_daily_user_events": fact_daily_user_events(daily, p.events),
    }


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    # Four of the models read the daily table, so it is computed once.
    daily = Warehouse.fresh(spark, "quality_report").stored(activity.without_derived_keys(p.daily), "intermediate", "daily_user_events")
    return quality.quality_report(models(p, activity.with_derived_keys(daily)), quality.declared_checks(p.events))


def null_value_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    checks = [c for c in quality.declared_checks(p.events) if c.model in ("stage_events", "stage_users")]
    return quality.null_value_failures({"stage_events": p.stage_events, "stage_users": p.stage_users}, checks)


def schema_contract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    m = models(p)
    return quality.schema_contract(spark, m, quality.declared_contracts(p.events))


def source_freshness_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    # Only that day's events count, so the scan skips the text of earlier ones.
    recent = staging.restrict_event_text(p.raw.raw_events, EVENTS_FRESHNESS_AS_OF.date(), None)
    return quality.event_freshness(staging.stage_events(recent, keep=("loaded_at",)), EVENTS_FRESHNESS_AS_OF)


def source_freshness_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    dates = p.raw.user_attributes.select(parse_date_prefix("user_created_on").alias("user_created_date"))
    return quality.user_freshness(dates, USERS_FRESHNESS_AS_OF)


def freshness_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    staged = staging.stage_events(p.raw.raw_events, keep=("loaded_at",))
    return quality.freshness_timeline(staged, p.raw.load_batches)


# ---------------------------------------------------------- approximations


def approx_daily_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_users(_p(spark, data_dir).stage_events)


def approx_events_per_user_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_events_per_user_quantiles(_p(spark, data_dir).daily)


def approx_heavy_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_users(_p(spark, data_dir).raw.raw_events)


# ------------------------------------------------------------ reference SQL
#
# DuckDB formulations over the raw tables, used as independent checks. They
# state each report directly (self joins, distinct counts) where the Spark
# jobs use cheaper equivalent plans.

_DAILY = f"daily AS ({DAILY_USER_EVENTS_SQL})"
_SE = f"se AS ({STAGE_EVENTS_SQL})"
_SU = f"su AS ({STAGE_USERS_SQL})"
_EE = f"ee AS ({EARLY_ENGAGEMENT_SQL})"
_KNOWN = "ke AS (SELECT se.* FROM se WHERE event_at IS NOT NULL AND user_id IN (SELECT user_id FROM su))"
_FEATURES = [f"{p}_{e}{s}" for e in EVENT_NAMES for p, s in (("has", "_f7d"), ("cnt_days", "_f7d"), ("cnt", "_events_f7d"))]

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_DAILY},
firsts AS (SELECT user_id, min(reporting_date) AS d FROM daily GROUP BY 1)
SELECT reporting_date,
       CAST(count(*) AS BIGINT) AS tracked_users,
       CAST(count_if(cnt_total_events > 0) AS BIGINT) AS active_users,
       CAST(sum(cnt_total_events) AS BIGINT) AS events,
       CAST((SELECT count(*) FROM firsts f WHERE f.d = daily.reporting_date) AS BIGINT) AS new_users
FROM daily GROUP BY reporting_date
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_DAILY},
act AS (SELECT user_id, reporting_date FROM daily WHERE cnt_total_events > 0),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-03', DATE '2025-04-09', INTERVAL 1 DAY) t(d)),
m AS (
  SELECT days.day,
         count(DISTINCT CASE WHEN a.reporting_date = days.day THEN a.user_id END) AS dau,
         count(DISTINCT CASE WHEN a.reporting_date > days.day - 7 THEN a.user_id END) AS wau,
         count(DISTINCT a.user_id) AS mau
  FROM days LEFT JOIN act a ON a.reporting_date <= days.day AND a.reporting_date > days.day - 28
  GROUP BY days.day)
SELECT day AS reporting_date, CAST(dau AS BIGINT) AS dau, CAST(wau AS BIGINT) AS wau, CAST(mau AS BIGINT) AS mau,
       CASE WHEN mau > 0 THEN dau / mau END AS stickiness
FROM m
"""

COHORT_RETENTION_CURVE_SQL = f"""
WITH {_DAILY}, {_SU},
cohort AS (SELECT user_id, user_created_date AS c FROM su
           WHERE user_created_date >= DATE '2025-03-03' AND user_created_date < DATE '2025-04-09'),
sizes AS (SELECT c, count(*) AS n FROM cohort GROUP BY c),
grid AS (SELECT c, n, CAST(k AS INTEGER) AS k FROM sizes, range(0, 40) t(k)
         WHERE c + CAST(k AS INTEGER) < DATE '2025-04-09')
SELECT g.c AS cohort_date, g.k AS day_number, CAST(g.n AS BIGINT) AS cohort_users,
       CAST(count(d.user_id) AS BIGINT) AS active_users, count(d.user_id) / g.n AS active_share
FROM grid g
LEFT JOIN cohort co ON co.c = g.c
LEFT JOIN daily d ON d.user_id = co.user_id AND d.reporting_date = g.c + g.k AND d.cnt_total_events > 0
GROUP BY g.c, g.k, g.n
"""

WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {_DAILY}, {_SU},
cohort AS (SELECT user_id, user_created_date AS c, CAST(date_trunc('week', user_created_date) AS DATE) AS w FROM su
           WHERE user_created_date >= DATE '2025-03-03' AND user_created_date < DATE '2025-04-09'),
sizes AS (SELECT w, count(*) AS n FROM cohort GROUP BY w)
SELECT co.w AS cohort_week, CAST(floor((d.reporting_date - co.c) / 7) AS INTEGER) AS week_number,
       CAST(s.n AS BIGINT) AS cohort_users,
       CAST(count(DISTINCT CASE WHEN d.cnt_total_events > 0 THEN d.user_id END) AS BIGINT) AS active_users,
       count(DISTINCT CASE WHEN d.cnt_total_events > 0 THEN d.user_id END) / s.n AS active_share
FROM daily d JOIN cohort co ON co.user_id = d.user_id JOIN sizes s ON s.w = co.w
GROUP BY 1, 2, 3, s.n
"""

USER_SESSIONS_SQL = f"""
WITH {_SE}, {_SU}, {_KNOWN},
g AS (SELECT *, CASE WHEN lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) IS NULL
                       OR event_at - lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM ke),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT event_name) AS BIGINT) AS distinct_names
FROM s GROUP BY user_id, sid
"""

SESSION_STATS_DAILY_SQL = f"""
WITH sess AS ({USER_SESSIONS_SQL})
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(epoch(session_end) - epoch(session_start)) AS mean_duration_seconds,
       avg(events) AS mean_events
FROM sess
WHERE CAST(timezone('UTC', session_start) AS DATE) >= DATE '2025-03-03'
  AND CAST(timezone('UTC', session_start) AS DATE) < DATE '2025-04-09'
GROUP BY 1
"""

SESSION_STATS_BY_PLATFORM_SQL = f"""
WITH sess AS ({USER_SESSIONS_SQL}), {_SU},
plat AS (SELECT user_id, min(creation_app_platform) AS creation_app_platform FROM su GROUP BY 1)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, plat.creation_app_platform,
       CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT sess.user_id) AS BIGINT) AS users,
       avg(epoch(session_end) - epoch(session_start)) AS mean_duration_seconds,
       avg(events) AS mean_events
FROM sess LEFT JOIN plat USING (user_id)
WHERE CAST(timezone('UTC', session_start) AS DATE) >= DATE '2025-03-03'
  AND CAST(timezone('UTC', session_start) AS DATE) < DATE '2025-04-09'
GROUP BY 1, 2
"""

_CATALOG_LIST = ", ".join(f"'{e}'" for e in EVENT_NAMES)

HOURLY_EVENT_VOLUME_SQL = f"""
WITH {_SE}
SELECT date_trunc('hour', event_at) AS event_hour,
       CASE WHEN event_name IN ({_CATALOG_LIST}) THEN event_name ELSE 'other' END AS event_group,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM se WHERE event_at IS NOT NULL GROUP BY 1, 2
"""

EVENT_MIX_BY_PLATFORM_SQL = f"""
WITH {_DAILY}, {_SU},
long AS ({" UNION ALL ".join(f"SELECT su.creation_app_source AS src, d.user_id, '{e}' AS event_name, d.cnt_{e}_events AS v FROM daily d JOIN su ON su.user_id = d.user_id" for e in EVENT_NAMES)}),
agg AS (SELECT src, event_name, sum(v) AS events, count(DISTINCT CASE WHEN v > 0 THEN user_id END) AS users FROM long GROUP BY 1, 2)
SELECT src AS creation_app_source, event_name, CAST(events AS BIGINT) AS events, CAST(users AS BIGINT) AS users,
       CASE WHEN sum(events) OVER (PARTITION BY src) > 0 THEN events / sum(events) OVER (PARTITION BY src) END AS share
FROM agg
"""

TOP_ACTIVE_USERS_SQL = f"""
WITH {_SE}, {_SU}, {_KNOWN},
c AS (SELECT user_id, count(*) AS events FROM ke
      WHERE CAST(timezone('UTC', event_at) AS DATE) >= DATE '2025-03-03'
        AND CAST(timezone('UTC', event_at) AS DATE) < DATE '2025-04-09' GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id,
                      CAST(events AS BIGINT) AS events FROM c) WHERE rank <= 100
"""

USER_FIRST_LAST_SEEN_SQL = f"""
WITH {_SE}, {_SU}, {_KNOWN}
SELECT user_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT CAST(timezone('UTC', event_at) AS DATE)) AS BIGINT) AS active_days
FROM ke GROUP BY 1
"""

ACTIVITY_STREAKS_SQL = f"""
WITH {_DAILY},
a AS (SELECT user_id, reporting_date,
             reporting_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY reporting_date) AS INTEGER) AS g
      FROM daily WHERE cnt_total_events > 0),
r AS (SELECT user_id, g, count(*) AS len, min(reporting_date) AS s FROM a GROUP BY 1, 2),
b AS (SELECT user_id, max(len) AS longest, arg_min(s, (-len, s)) AS start, sum(len) AS act FROM r GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM daily)
SELECT u.user_id, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_streak, b.start AS streak_start,
       CAST(coalesce(b.act, 0) AS BIGINT) AS active_days
FROM u LEFT JOIN b USING (user_id)
"""

INACTIVITY_GAPS_SQL = f"""
WITH {_DAILY},
a AS (SELECT user_id, reporting_date, lag(reporting_date) OVER (PARTITION BY user_id ORDER BY reporting_date) AS prev
      FROM daily WHERE cnt_total_events > 0),
g AS (SELECT user_id, max(reporting_date - prev - 1) AS gap, max(reporting_date) AS last FROM a GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM daily)
SELECT u.user_id, CAST(g.gap AS INTEGER) AS longest_gap_days,
       CAST(DATE '2025-04-08' - g.last AS INTEGER) AS days_since_last_active
FROM u LEFT JOIN g USING (user_id)
"""

LIFECYCLE_STATES_SQL = f"""
WITH {_DAILY},
f AS (SELECT user_id, min(reporting_date) AS first FROM daily GROUP BY 1)
SELECT d.user_id, d.reporting_date,
       CASE WHEN d.reporting_date = f.first THEN 'new'
            WHEN d.cnt_total_events > 0 AND EXISTS (
                 SELECT 1 FROM daily p WHERE p.user_id = d.user_id AND p.cnt_total_events > 0
                   AND p.reporting_date >= d.reporting_date - 7 AND p.reporting_date < d.reporting_date) THEN 'active'
            WHEN d.cnt_total_events > 0 THEN 'resurrected'
            ELSE 'dormant' END AS state
FROM daily d JOIN f USING (user_id)
"""

TIME_TO_FIRST_EVENT_SQL = f"""
WITH {_SE}, {_SU}
SELECT su.user_id, se.event_name, min(se.event_at) AS first_at,
       (epoch(min(se.event_at)) - epoch(CAST(su.user_created_date AS TIMESTAMP))) / 3600.0 AS hours_to_first
FROM su JOIN se ON se.user_id = su.user_id
WHERE su.user_created_date IS NOT NULL AND se.event_name IN ({_CATALOG_LIST})
  AND se.event_at >= timezone('UTC', CAST(su.user_created_date AS TIMESTAMP))
GROUP BY 1, 2, su.user_created_date
"""

ONBOARDING_FUNNEL_SQL = f"""
WITH {_EE}, {_SU},
pop AS (SELECT ee.* FROM ee JOIN su USING (user_id)
        WHERE su.user_created_date >= DATE '2025-03-03' AND su.user_created_date < DATE '2025-04-03'),
c AS (SELECT count(*) AS s1,
             count_if(coalesce(has_log_in_to_app_f7d, false)) AS s2,
             count_if(coalesce(has_log_in_to_app_f7d AND has_add_new_password_to_vault_f7d, false)) AS s3,
             count_if(coalesce(has_log_in_to_app_f7d AND has_add_new_password_to_vault_f7d
                               AND has_perform_autofill_f7d, false)) AS s4 FROM pop)
SELECT * FROM (
  SELECT 1 AS step, 'created' AS step_name, CAST(s1 AS BIGINT) AS users, CASE WHEN s1 > 0 THEN s1 / s1 END AS share_of_created FROM c
  UNION ALL SELECT 2, 'logged_in', CAST(s2 AS BIGINT), CASE WHEN s1 > 0 THEN s2 / s1 END FROM c
  UNION ALL SELECT 3, 'added_password', CAST(s3 AS BIGINT), CASE WHEN s1 > 0 THEN s3 / s1 END FROM c
  UNION ALL SELECT 4, 'used_autofill', CAST(s4 AS BIGINT), CASE WHEN s1 > 0 THEN s4 / s1 END FROM c)
"""

EVENT_TYPE_ADOPTION_SQL = f"""
WITH {_EE}
{" UNION ALL ".join(f"SELECT creation_app_platform, '{e}' AS event_name, CAST(count(*) AS BIGINT) AS users, CAST(count_if(has_{e}_f7d) AS BIGINT) AS adopters, count_if(has_{e}_f7d) / count(*) AS adoption_rate FROM ee GROUP BY 1" for e in EVENT_NAMES)}
"""

RETENTION_BY_PLATFORM_SQL = f"""
WITH {_EE}, {_SU}
SELECT ee.creation_app_platform, any_value(su.creation_app_source) AS creation_app_source,
       CAST(count(*) AS BIGINT) AS users, CAST(count_if(ee.is_retained_4_weeks) AS BIGINT) AS retained,
       count_if(ee.is_retained_4_weeks) / count(*) AS retention_rate
FROM ee LEFT JOIN su USING (user_id) GROUP BY 1
"""

RETENTION_BY_COHORT_WEEK_PLATFORM_SQL = f"""
WITH {_EE}, {_SU}, created AS (SELECT user_id, min(user_created_date) AS d FROM su GROUP BY 1)
SELECT CAST(date_trunc('week', created.d) AS DATE) AS cohort_week, ee.creation_app_platform,
       CAST(count(*) AS BIGINT) AS users, CAST(count_if(ee.is_retained_4_weeks) AS BIGINT) AS retained,
       count_if(ee.is_retained_4_weeks) / count(*) AS retention_rate
FROM ee LEFT JOIN created USING (user_id) GROUP BY 1, 2
"""

RETENTION_BY_FIRST_WEEK_ACTIVITY_SQL = f"""
WITH {_EE}
SELECT cnt_days_log_in_to_app_f7d AS login_days, CAST(count(*) AS BIGINT) AS users,
       CAST(count_if(is_retained_4_weeks) AS BIGINT) AS retained, count_if(is_retained_4_weeks) / count(*) AS retention_rate
FROM ee GROUP BY 1
"""

COHORT_PROFILE_SQL = f"""
WITH {_EE},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, is_retained_4_weeks FROM ee" for c in _FEATURES)}),
n AS (SELECT is_retained_4_weeks, count(*) AS rows FROM ee GROUP BY 1)
SELECT feature, value, l.is_retained_4_weeks, CAST(count(*) AS BIGINT) AS users, count(*) / any_value(n.rows) AS share
FROM long l JOIN n USING (is_retained_4_weeks) GROUP BY 1, 2, 3
"""

_CORR_COLS = _FEATURES + ["is_retained_4_weeks"]

FEATURE_CORRELATION_SQL = f"""
WITH {_EE},
x AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _CORR_COLS)} FROM ee)
{" UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST(count_if({a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS rows, "
    f"CASE WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS correlation FROM x"
    for i, a in enumerate(_CORR_COLS) for b in _CORR_COLS[i + 1:])}
"""

LABEL_DISTRIBUTION_SQL = """
SELECT user_retained_4_weeks, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM user_attributes GROUP BY 1
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS rows FROM raw_events WHERE event_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

DISALLOWED_EVENT_NAMES_SQL = f"""
SELECT event_name, CAST(count(*) AS BIGINT) AS rows FROM raw_events
WHERE event_name IS NOT NULL AND event_name NOT IN ({_CATALOG_LIST}) GROUP BY 1
"""

UNKNOWN_EVENT_NAMES_SQL = f"""
SELECT r.event_name, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT r.user_id) AS BIGINT) AS users,
       any_value(c.event_name) AS cleaned_match
FROM raw_events r
LEFT JOIN event_catalog c ON c.event_name = lower(regexp_replace(r.event_name, '^[\\s\\x0B]+|[\\s\\x0B]+$', '', 'g'))
WHERE r.event_name IS NULL OR r.event_name NOT IN ({_CATALOG_LIST})
GROUP BY r.event_name
"""

EVENT_TIME_OFFSETS_SQL = f"""
WITH p AS (SELECT r.event_at AS raw, se.event_at AS ts FROM raw_events r POSITIONAL JOIN ({STAGE_EVENTS_SQL}) se),
g AS (SELECT CASE WHEN ts IS NULL THEN 'invalid'
                  WHEN raw LIKE '%Z' THEN 'Z'
                  WHEN regexp_matches(raw, '[+-]\\d{{2}}:\\d{{2}}$') THEN right(raw, 6)
                  ELSE 'none' END AS offset_text FROM p)
SELECT offset_text, CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM raw_events) AS share
FROM g GROUP BY 1
"""

BATCH_REDELIVERY_REPORT_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (coalesce(event_name, '<null>'), event_name IS NULL, coalesce(user_id, '<null>'), user_id IS NULL,
                       coalesce(event_at, '<null>'), event_at IS NULL)) = 1 AS same_content
FROM raw_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH p AS (SELECT r.loaded_at, se.event_at FROM raw_events r POSITIONAL JOIN ({STAGE_EVENTS_SQL}) se),
l AS (SELECT CAST(timezone('UTC', event_at) AS DATE) AS event_day,
             (epoch(loaded_at) - epoch(event_at)) / 3600.0 AS h FROM p WHERE event_at IS NOT NULL)
SELECT event_day, CASE WHEN h < 0 THEN 'negative' WHEN h < 6 THEN 'under_6h' WHEN h < 48 THEN '6h_to_48h'
                       WHEN h < 96 THEN '2d_to_4d' ELSE 'over_4d' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS rows
FROM l GROUP BY 1, 2
"""

ORPHAN_EVENTS_REPORT_SQL = f"""
WITH {_SE}, {_SU}
SELECT user_id, CAST(count(*) AS BIGINT) AS events, min(event_at) AS first_event_at,
       lower(user_id) IN (SELECT user_id FROM su) AS case_variant
FROM se WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM su)
GROUP BY 1
"""

LATE_EVENTS_BEYOND_LOOKBACK_SQL = f"""
WITH p AS (SELECT r.event_id, r.user_id, r.loaded_at, CAST(timezone('UTC', se.event_at) AS DATE) AS d
           FROM raw_events r POSITIONAL JOIN ({STAGE_EVENTS_SQL}) se)
SELECT event_id, user_id, d AS event_day, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - d AS INTEGER) AS days_late
FROM p
WHERE d >= DATE '2025-03-03' AND d < DATE '2025-04-09'
  AND loaded_at > timezone('UTC', CAST(least(d + 4, DATE '2025-04-09') AS TIMESTAMP) + INTERVAL 6 HOUR)
"""

NULL_VALUE_FAILURES_SQL = f"""
WITH {_SE}, {_SU}
SELECT 'stage_events' AS model, 'event_id' AS "column", CAST(count_if(event_id IS NULL) AS BIGINT) AS null_rows FROM se
UNION ALL SELECT 'stage_events', 'event_name', CAST(count_if(event_name IS NULL) AS BIGINT) FROM se
UNION ALL SELECT 'stage_events', 'event_at', CAST(count_if(event_at IS NULL) AS BIGINT) FROM se
UNION ALL SELECT 'stage_users', 'user_id', CAST(count_if(user_id IS NULL) AS BIGINT) FROM su
UNION ALL SELECT 'stage_users', 'user_created_date', CAST(count_if(user_created_date IS NULL) AS BIGINT) FROM su
UNION ALL SELECT 'stage_users', 'creation_app_platform', CAST(count_if(creation_app_platform IS NULL) AS BIGINT) FROM su
UNION ALL SELECT 'stage_users', 'creation_app_source', CAST(count_if(creation_app_source IS NULL) AS BIGINT) FROM su
UNION ALL SELECT 'stage_users', 'is_retained_4_weeks', CAST(count_if(is_retained_4_weeks IS NULL) AS BIGINT) FROM su
"""

SOURCE_FRESHNESS_EVENTS_SQL = f"""
WITH p AS (SELECT r.loaded_at, se.event_at FROM raw_events r POSITIONAL JOIN ({STAGE_EVENTS_SQL}) se),
a AS (SELECT TIMESTAMPTZ '2025-04-08 12:00:00+00:00' AS as_of),
n AS (SELECT max(event_at) AS newest FROM p, a
      WHERE event_at IS NOT NULL AND loaded_at <= a.as_of
        AND CAST(timezone('UTC', a.as_of) AS DATE) - CAST(timezone('UTC', event_at) AS DATE) < 1)
SELECT 'raw_events' AS source, a.as_of, n.newest, epoch(a.as_of) - epoch(n.newest) AS age_seconds,
       CASE WHEN n.newest IS NULL OR epoch(a.as_of) - epoch(n.newest) > 7200 THEN 'error'
            WHEN epoch(a.as_of) - epoch(n.newest) > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM a, n
"""

SOURCE_FRESHNESS_USERS_SQL = r"""
WITH a AS (SELECT TIMESTAMPTZ '2025-04-12 12:00:00+00:00' AS as_of),
n AS (SELECT timezone('UTC', CAST(max(CASE WHEN regexp_full_match(substr(user_created_on, 1, 10), '\d{4}-\d{2}-\d{2}')
                                     THEN TRY_CAST(substr(user_created_on, 1, 10) AS DATE) END) AS TIMESTAMP)) AS newest
      FROM user_attributes)
SELECT 'user_attributes' AS source, a.as_of, n.newest, epoch(a.as_of) - epoch(n.newest) AS age_seconds,
       CASE WHEN n.newest IS NULL OR epoch(a.as_of) - epoch(n.newest) > 172800 THEN 'error'
            WHEN epoch(a.as_of) - epoch(n.newest) > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM a, n
"""

FRESHNESS_TIMELINE_SQL = f"""
WITH p AS (SELECT r.loaded_at, se.event_at FROM raw_events r POSITIONAL JOIN ({STAGE_EVENTS_SQL}) se
           WHERE se.event_at IS NOT NULL),
n AS (SELECT b.batch_id, b.loaded_at AS as_of,
             (SELECT max(p.event_at) FROM p WHERE p.loaded_at <= b.loaded_at
                AND CAST(timezone('UTC', b.loaded_at) AS DATE) - CAST(timezone('UTC', p.event_at) AS DATE) < 1) AS newest
      FROM load_batches b)
SELECT batch_id, as_of, newest, epoch(as_of) - epoch(newest) AS age_seconds,
       CASE WHEN newest IS NULL OR epoch(as_of) - epoch(newest) > 7200 THEN 'error'
            WHEN epoch(as_of) - epoch(newest) > 3600 THEN 'warn' ELSE 'pass' END AS status
FROM n
"""

APPROX_HEAVY_USERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS approx_events, count(*) / (SELECT count(*) FROM raw_events) AS share
FROM raw_events WHERE user_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_events)
"""
