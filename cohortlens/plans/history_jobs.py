"""Label history jobs: snapshots, point-in-time lookups, change logs and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import history
from cohortlens.session import prepare, run_dir
from cohortlens.sources.raw import RawTables
from cohortlens.sources.tables import VersionedTable

# The moment of the point-in-time label lookup.
LABEL_AS_OF = dt.datetime(2025, 4, 20, 0, 0, tzinfo=dt.timezone.utc)


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return RawTables(spark, data_dir).label_extracts


def label_history_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of each user's raw label over all extracts, one run per extract."""
    store = history.LabelHistory(spark, run_dir(spark, "label_history"))
    return history.snapshot_all(store, _extracts(spark, data_dir))


def label_history_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_as_of(label_history_snapshot_job(spark, data_dir), LABEL_AS_OF)


def label_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.change_log(label_history_snapshot_job(spark, data_dir))


def retained_flag_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.retained_flag_dates(label_history_snapshot_job(spark, data_dir))


def upsert_user_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current label per user after merging every extract in order."""
    store = VersionedTable(spark, run_dir(spark, "current_labels"))
    return history.upsert_all(store, _extracts(spark, data_dir))


# ------------------------------------------------------------ reference SQL

_CHANGES = """
WITH e AS (SELECT DISTINCT extracted_at, user_id, user_retained_4_weeks AS l FROM label_extracts),
p AS (SELECT *, lag(l) OVER (PARTITION BY user_id ORDER BY extracted_at) AS pl,
             row_number() OVER (PARTITION BY user_id ORDER BY extracted_at) AS rn FROM e),
c AS (SELECT * FROM p WHERE rn = 1 OR pl IS DISTINCT FROM l)
SELECT user_id, l, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY user_id ORDER BY extracted_at) AS valid_to
FROM c
"""

LABEL_HISTORY_SNAPSHOT_SQL = f"""
SELECT md5(user_id || '|' || strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       user_id, l AS user_retained_4_weeks, valid_from AS updated_at, valid_from, valid_to
FROM ({_CHANGES})
"""

LABEL_HISTORY_AS_OF_SQL = f"""
SELECT user_id, l AS user_retained_4_weeks FROM ({_CHANGES})
WHERE valid_from <= TIMESTAMPTZ '2025-04-20 00:00:00+00:00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-04-20 00:00:00+00:00' < valid_to)
"""

LABEL_CHANGE_LOG_SQL = f"""
SELECT user_id, valid_from AS changed_at, CAST(lag(l) OVER (PARTITION BY user_id ORDER BY valid_from) AS INTEGER) AS old_label,
       CAST(l AS INTEGER) AS new_label
FROM ({_CHANGES})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from) > 1
"""

RETAINED_FLAG_DATES_SQL = f"""
SELECT user_id, min(valid_from) FILTER (WHERE l = 1) AS first_flagged_at,
       bool_or(l IS NOT DISTINCT FROM 1 AND valid_to IS NULL) AS still_flagged
FROM ({_CHANGES}) GROUP BY user_id HAVING count(*) FILTER (WHERE l = 1) > 0
"""

UPSERT_USER_ATTRIBUTES_SQL = """
SELECT user_id, user_retained_4_weeks, extracted_at AS last_extracted_at
FROM (SELECT DISTINCT * FROM label_extracts)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY extracted_at DESC) = 1
"""
