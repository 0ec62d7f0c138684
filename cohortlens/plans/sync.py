"""Sync of engagement records to external systems: only what is new or has changed.

The state as last sent is a versioned table. A sync compares the current
records with it, stores the differences for the sender and then the new state. A
sync that stops in between sends the same records again, never too few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import activity, features
from cohortlens.plans.incremental_jobs import STORED_END, STORED_SQL
from cohortlens.plans.jobs import DAILY_USER_EVENTS_SQL, EARLY_ENGAGEMENT_SQL
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.tables import VersionedTable


def changes(current: DataFrame, last: DataFrame | None, key: str = "user_id") -> DataFrame:
    """Rows of ``current`` that ``last`` lacks, marked 'insert' for a new key, else 'update'.

    NULL equals NULL. Without a last state every row is an insert.
    """
    columns = [c for c in current.columns if c != key]
    if last is None:
        return current.select(key, F.lit("insert").alias("change"), *columns)
    known = last.select(key, F.lit(True).alias("known")).distinct()
    change = F.when(F.col("known"), "update").otherwise("insert").alias("change")
    return current.subtract(last.select(*current.columns)).join(known, key, "left").select(key, change, *columns)


def sync(store: VersionedTable, current: DataFrame, wh: Warehouse) -> DataFrame:
    """Store and return the changes since the last sync, then keep ``current`` as sent."""
    found = wh.table(changes(current, store.read(current.schema)), "sync", "engagement_changes")
    store.write(current)
    return found


def engagement_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement records to send now, after a sync at the end of 1 April."""
    p = EngagementPipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "engagement_sync")
    store = VersionedTable(spark, wh.path("sync", "engagement_state"))
    midnight = dt.datetime.combine(STORED_END, dt.time(0), dt.timezone.utc)
    loaded = p.raw.raw_events.where(F.col("loaded_at") <= F.lit(midnight).cast("timestamp"))
    daily = activity.daily_user_events(loaded, p.stage_users, p.events, p.start, STORED_END)
    sync(store, features.early_engagement(p.first_week(daily), p.stage_users, p.events, p.days), wh)
    return sync(store, wh.stored(p.engagement(), "onboarding", "early_engagement"), wh)


_LAST_SYNC_SQL = EARLY_ENGAGEMENT_SQL.replace(DAILY_USER_EVENTS_SQL, STORED_SQL)

ENGAGEMENT_SYNC_SQL = f"""
WITH last AS ({_LAST_SYNC_SQL}), now AS ({EARLY_ENGAGEMENT_SQL})
SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM last) THEN 'update' ELSE 'insert' END AS change, * EXCLUDE (user_id)
FROM (SELECT * FROM now EXCEPT SELECT * FROM last)
"""
