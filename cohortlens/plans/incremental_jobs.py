"""Jobs around the stored daily table: refreshes, replays, rebuilds and scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.catalog import catalog_names
from cohortlens.operators.activity import daily_user_events, with_derived_keys, without_derived_keys
from cohortlens.plans.jobs import EVENT_NAMES, STAGE_EVENTS_SQL, STAGE_USERS_SQL
from cohortlens.plans.incremental import DailyTable, drift, refresh_daily, reload_cutoff_frame, repair_days, replay_daily_refresh
from cohortlens.plans.pipeline import PERIOD_END, PERIOD_START, EngagementPipeline
from cohortlens.plans.warehouse import Warehouse

# The stored state an incremental run starts from: a build up to this end,
# from the rows loaded by its midnight.
STORED_END = dt.date(2025, 4, 2)
# Daily runs of the replay, one per day at 06:00 UTC.
REPLAY_FIRST_RUN = PERIOD_START + dt.timedelta(days=1)
REPLAY_LAST_RUN = PERIOD_END
# First run of the schema-evolution example ends before the new event type.
EVOLUTION_FIRST_END = dt.date(2025, 3, 24)
# The week read by the partition-pruned scan.
SCAN_START = dt.date(2025, 3, 17)
SCAN_END = dt.date(2025, 3, 24)
LOOKBACK_DAYS = 2


def _table(spark: SparkSession, name: str) -> tuple[Warehouse, DailyTable]:
    wh = Warehouse.fresh(spark, name)
    return wh, DailyTable(spark, wh.path("intermediate", "daily_user_events"))


def _loaded_by(raw: DataFrame, moment: dt.datetime) -> DataFrame:
    return raw.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp"))


def _stored_state(p: EngagementPipeline, table: DailyTable) -> None:
    """The table as built with end ``STORED_END`` from rows loaded by its midnight."""
    visible = _loaded_by(p.raw.raw_events, dt.datetime.combine(STORED_END, dt.time(0), dt.timezone.utc))
    refresh_daily(table, visible, p.stage_users, p.events, PERIOD_START, STORED_END, LOOKBACK_DAYS)


def reload_cutoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored date and the next run's cutoff, read from the stored table."""
    p = EngagementPipeline(spark, data_dir)
    _, table = _table(spark, "reload_cutoff")
    _stored_state(p, table)
    return reload_cutoff_frame(spark, table, LOOKBACK_DAYS)


def refresh_daily_user_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incremental run over the stored state with all rows and the full period."""
    p = EngagementPipeline(spark, data_dir)
    _, table = _table(spark, "refresh_daily_user_events")
    _stored_state(p, table)
    refresh_daily(table, p.raw.raw_events, p.stage_users, p.events, PERIOD_START, PERIOD_END, LOOKBACK_DAYS)
    return table.rows(p.events)


def replayed_table(spark: SparkSession, data_dir: str, name: str = "replay_daily_refresh") -> tuple[EngagementPipeline, DailyTable]:
    p = EngagementPipeline(spark, data_dir)
    wh, table = _table(spark, name)
    users = wh.stored(p.stage_users, "staging", "stage_users")
    replay_daily_refresh(table, p.raw.raw_events, users, p.events, PERIOD_START, REPLAY_FIRST_RUN, REPLAY_LAST_RUN, LOOKBACK_DAYS)
    return p, table


def replay_daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after a month of daily incremental runs against arriving data."""
    p, table = replayed_table(spark, data_dir)
    return table.rows(p.events)


def full_refresh_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a stored table from scratch over all rows, replacing every partition.

    Starts from the table that a month of incremental runs left and recovers the
    events they missed.
    """
    p, table = replayed_table(spark, data_dir, "full_refresh_daily")
    refresh_daily(table, p.raw.raw_events, p.stage_users, p.events, PERIOD_START, PERIOD_END, full_refresh=True)
    return table.rows(p.events)


def incremental_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where the replayed incremental table differs from a full rebuild."""
    p, table = replayed_table(spark, data_dir, "incremental_drift")
    full = Warehouse.fresh(spark, "incremental_drift").stored(without_derived_keys(p.daily), "intermediate", "full_rebuild")
    return drift(table.rows(p.events), with_derived_keys(full), p.events)


def late_day_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the table that a month of incremental runs left: the days that missed late events."""
    p, table = replayed_table(spark, data_dir, "late_day_repair")
    wh = Warehouse.fresh(spark, "late_day_repair")
    return repair_days(table, wh.read_daily(p.events, wh.write_daily(p.daily, p.events)), p.events)


def schema_evolution_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a newly tracked event type to the stored table by an incremental run."""
    p = EngagementPipeline(spark, data_dir)
    _, table = _table(spark, "schema_evolution_refresh")
    early = catalog_names(p.raw.event_catalog, tracked_before=EVOLUTION_FIRST_END)
    refresh_daily(table, p.raw.raw_events, p.stage_users, early, PERIOD_START, EVOLUTION_FIRST_END, LOOKBACK_DAYS)
    refresh_daily(table, p.raw.raw_events, p.stage_users, p.events, PERIOD_START, PERIOD_END, LOOKBACK_DAYS)
    return table.rows(p.events)


def daily_range_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week of the stored daily table; only that week's files are read."""
    p = EngagementPipeline(spark, data_dir)
    _, table = _table(spark, "daily_range_scan")
    table.full_build(daily_user_events(p.raw.raw_events, p.stage_users, p.events, PERIOD_START, PERIOD_END), p.events)
    return table.read(SCAN_START, SCAN_END)


# ------------------------------------------------------------ reference SQL
#
# The incremental tables stated directly: a day keeps the counts of the last
# run that recomputed it, so each day's events are those loaded by that run.

STAGED_LOADED_SQL = STAGE_EVENTS_SQL.replace("END AS event_at\nFROM raw_events", "END AS event_at, loaded_at\nFROM raw_events")


def _daily_sql(end: str, loaded_by: str = "TRUE") -> str:
    """Daily table for ``[2025-03-03, end)`` counting events whose load time meets ``loaded_by``
    (an expression over ``loaded_at`` and the event day ``d``)."""
    counts = ",\n       ".join(
        f"count(CASE WHEN event_name = '{e}' THEN 1 END) AS cnt_{e}_events" for e in EVENT_NAMES
    )
    cols = ", ".join(f"CAST(coalesce(c.cnt_{e}_events, 0) AS BIGINT) AS cnt_{e}_events" for e in EVENT_NAMES)
    return f"""
WITH su AS ({STAGE_USERS_SQL}),
spine AS (SELECT CAST(x AS DATE) AS date_day FROM range(DATE '2025-03-03', DATE '{end}', INTERVAL 1 DAY) t(x)),
se AS (SELECT *, CAST(timezone('UTC', event_at) AS DATE) AS d FROM ({STAGED_LOADED_SQL}) s WHERE event_at IS NOT NULL),
counts AS (SELECT d, user_id, count(*) AS cnt_total_events, {counts}
           FROM se WHERE user_id IS NOT NULL AND ({loaded_by}) GROUP BY 1, 2)
SELECT md5(strftime(s.date_day, '%Y-%m-%d') || '-' || su.user_id) AS unique_key,
       s.date_day AS reporting_date, su.user_id,
       CAST(coalesce(c.cnt_total_events, 0) AS BIGINT) AS cnt_total_events, {cols}
FROM spine s JOIN su ON s.date_day >= su.user_created_date
LEFT JOIN counts c ON c.d = s.date_day AND c.user_id = su.user_id
"""


STORED_SQL = _daily_sql("2025-04-02", "loaded_at <= TIMESTAMPTZ '2025-04-02 00:00:00+00:00'")
_FULL_SQL = _daily_sql("2025-04-09")
_REPLAY_LOADED = (
    "loaded_at <= timezone('UTC', CAST(least(d + 4, DATE '2025-04-09') AS TIMESTAMP) + INTERVAL 6 HOUR)"
)

RELOAD_CUTOFF_SQL = f"""
SELECT max(reporting_date) AS latest_date, CAST(max(reporting_date) - 2 AS DATE) AS cutoff FROM ({STORED_SQL})
"""

REFRESH_DAILY_USER_EVENTS_SQL = f"""
SELECT * FROM ({STORED_SQL}) WHERE reporting_date < DATE '2025-03-30'
UNION ALL
SELECT * FROM ({_FULL_SQL}) WHERE reporting_date >= DATE '2025-03-30'
"""

REPLAY_DAILY_REFRESH_SQL = _daily_sql("2025-04-09", _REPLAY_LOADED)

FULL_REFRESH_DAILY_SQL = _FULL_SQL

INCREMENTAL_DRIFT_SQL = f"""
SELECT coalesce(r.unique_key, f.unique_key) AS unique_key,
       coalesce(r.reporting_date, f.reporting_date) AS reporting_date,
       coalesce(r.user_id, f.user_id) AS user_id,
       r.cnt_total_events AS replay_total, f.cnt_total_events AS full_total,
       r.unique_key IS NOT NULL AS in_replay, f.unique_key IS NOT NULL AS in_full
FROM ({REPLAY_DAILY_REFRESH_SQL}) r FULL OUTER JOIN ({_FULL_SQL}) f ON r.unique_key = f.unique_key
WHERE r.unique_key IS NULL OR f.unique_key IS NULL
   OR r.cnt_total_events IS DISTINCT FROM f.cnt_total_events
   {" ".join(f"OR r.cnt_{e}_events IS DISTINCT FROM f.cnt_{e}_events" for e in EVENT_NAMES)}
"""

LATE_DAY_REPAIR_SQL = f"""
SELECT r.reporting_date, CAST(count(*) AS BIGINT) AS changed_rows,
       CAST(sum(f.cnt_total_events - r.cnt_total_events) AS BIGINT) AS recovered_events
FROM ({REPLAY_DAILY_REFRESH_SQL}) r JOIN (SELECT DISTINCT * FROM ({_FULL_SQL})) f ON r.unique_key = f.unique_key
WHERE r.cnt_total_events <> f.cnt_total_events
   {" ".join(f"OR r.cnt_{e}_events <> f.cnt_{e}_events" for e in EVENT_NAMES)}
GROUP BY 1
"""

SCHEMA_EVOLUTION_REFRESH_SQL = f"""
SELECT * REPLACE (CASE WHEN reporting_date < DATE '2025-03-21' THEN NULL
                       ELSE cnt_generate_password_events END AS cnt_generate_password_events)
FROM ({_FULL_SQL})
"""

DAILY_RANGE_SCAN_SQL = f"""
SELECT * FROM ({_FULL_SQL}) WHERE reporting_date >= DATE '2025-03-17' AND reporting_date < DATE '2025-03-24'
"""
