"""The engagement mart from checked rows only; the others go to quarantine with reasons.

Each row must pass the not-null and accepted-value checks declared for its
table. An event must also belong to a user who passed, or to no user. All
declared checks then run over everything the build made, and only a build
without a failure is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import activity, features, quality, staging
from cohortlens.plans.jobs import DEDUPE_EVENTS_SQL, EARLY_ENGAGEMENT_SQL, STAGE_EVENTS_SQL, STAGE_USERS_SQL
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.warehouse import Warehouse


class FailedChecks(ValueError):
    """A build breaks declared checks and was not published."""


def broken_checks(checks: Sequence[quality.Check], model: str) -> list[Column]:
    """For each row check of ``model`` its name where a row breaks it, else NULL."""
    found = []
    for c in checks:
        value = F.col(c.column_name)
        if c.model == model and c.check_name == "not_null":
            found.append(F.when(value.isNull(), f"not_null {c.column_name}"))
        if c.model == model and c.check_name == "accepted_values":
            found.append(F.when(~value.isin(*c.values), f"accepted_values {c.column_name}"))
    return found


def valid_rows(p: EngagementPipeline, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Staged users and events that pass their row checks; the others go to quarantine."""
    checks = quality.declared_checks(p.events)
    reasons = F.array_compact(F.array(*broken_checks(checks, "stage_users"))).alias("reasons")
    checked_users = wh.stored(p.stage_users.select("*", reasons), "staging", "checked_users")
    wh.table(checked_users.where(F.size("reasons") > 0), "quarantine", "users")
    users = checked_users.where(F.size("reasons") == 0).drop("reasons")

    known = users.select("user_id", F.lit(True).alias("known")).distinct()
    events = staging.dedupe_events(p.raw.raw_events).join(known, "user_id", "left")
    orphan = F.when(F.col("user_id").isNotNull() & F.col("known").isNull(), "relationships user_id")
    reasons = F.array_compact(F.array(*broken_checks(checks, "stage_events"), orphan)).alias("reasons")
    checked_events = wh.stored(events.select(*staging.STAGE_EVENTS_COLUMNS, reasons), "staging", "checked_events")
    wh.table(checked_events.where(F.size("reasons") > 0), "quarantine", "events")
    return users, checked_events.where(F.size("reasons") == 0).drop("reasons")


def gated_engagement(p: EngagementPipeline, wh: Warehouse) -> DataFrame:
    """Build, check and publish ``onboarding.early_engagement`` from valid rows.

    Dropped rows are in ``quarantine.users`` and ``quarantine.events``, whether or
    not the build passes.
    """
    users, staged = valid_rows(p, wh)
    counts = activity.count_events_by_day(staged, p.events)
    daily = wh.read_daily(p.events, wh.write_daily(activity.fill_days(counts, users, p.events, p.start, p.end), p.events))
    first_week = p.first_week(daily)
    engagement = wh.stored(features.early_engagement(first_week, users, p.events, p.days), "staging", "engagement")
    relations = {
        "stage_events": staged,
        "stage_users": users,
        "date_spine": activity.date_spine(p.spark, p.start, p.end),
        "daily_user_events": daily,
        "first_week_features": first_week,
        "early_engagement": engagement,
        "dim_users": features.dim_users(users),
        "fact_events": features.fact_events(staged),
        "fact_daily_user_events": features.fact_daily_user_events(daily, p.events),
    }
    failed = quality.quality_report(relations, quality.declared_checks(p.events)).where("failures > 0").collect()
    if failed:
        raise FailedChecks(", ".join(f"{r['model']}: {r['check_name']} {r['column_name']} ({r['failures']})" for r in failed))
    return wh.table(engagement, "onboarding", "early_engagement")


def gated_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement mart of valid users and valid events."""
    p = EngagementPipeline(spark, data_dir)
    return gated_engagement(p, Warehouse.fresh(spark, "gated_build"))


GATED_BUILD_SQL = f"""
WITH valid_users AS (
  SELECT * FROM ({STAGE_USERS_SQL})
  WHERE user_id IS NOT NULL AND user_created_date IS NOT NULL AND is_retained_4_weeks IS NOT NULL
    AND creation_app_platform IN {quality.ACCEPTED_PLATFORMS} AND creation_app_source IN {quality.ACCEPTED_SOURCES}),
valid_events AS (
  SELECT event_id, event_name, user_id, event_at FROM ({DEDUPE_EVENTS_SQL})
  WHERE event_at IS NOT NULL AND event_name IN (SELECT event_name FROM event_catalog)
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM valid_users)))
SELECT * FROM ({EARLY_ENGAGEMENT_SQL.replace(STAGE_USERS_SQL, "SELECT * FROM valid_users").replace(STAGE_EVENTS_SQL, "SELECT * FROM valid_events")})
"""
