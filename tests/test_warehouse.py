"""Builds that go on from stored tables, and what they publish in the catalog."""

from __future__ import annotations

import duckdb
import pytest

from cohortlens.plans import jobs

STATE_SQL = """
SELECT e.extracted_at,
       (SELECT count(*) FROM read_parquet('{0}/raw_events.parquet') r WHERE r.loaded_at <= e.extracted_at)
FROM (SELECT DISTINCT extracted_at FROM read_parquet('{0}/label_extracts.parquet')) e ORDER BY 1
"""


def test_marts_are_published_under_their_namespaces(spark, sf0001):
    rows = jobs.early_engagement_job(spark, sf0001).count()
    jobs.early_engagement_job(spark, sf0001)
    assert spark.table("onboarding.early_engagement").count() == rows > 0
    assert jobs.dim_users_job(spark, sf0001).count() == spark.table("core.dim_users").count()


def test_entries_of_others_are_not_replaced(spark, sf0001):
    jobs.fact_events_job(spark, sf0001)
    spark.sql("DROP VIEW core.fact_events")
    spark.sql("CREATE VIEW core.fact_events AS SELECT 1 AS mine")
    with pytest.raises(ValueError):
        jobs.fact_events_job(spark, sf0001)
    assert spark.table("core.fact_events").columns == ["mine"]
    spark.sql("DROP VIEW core.fact_events")
