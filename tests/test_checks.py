"""Data checks, schema contracts, raw-row validation, SQL over the warehouse
and the approximate reports, each against a direct DuckDB computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import quality, usage
from cohortlens.operators.staging import validate_raw_events
from cohortlens.plans import report_jobs
from cohortlens.plans.jobs import STAGE_EVENTS_SQL, STAGE_USERS_SQL
from cohortlens.sources.raw import RAW_EVENTS_SCHEMA
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows


def test_checked_values_are_small_and_few(spark):
    """Keys travel as hashes, and a column that is only checked for NULLs adds no row for other values."""
    checks = [quality.Check("m", "not_null", "key"), quality.Check("m", "unique", "key"), quality.Check("m", "not_null", "day")]
    model = spark.createDataFrame([("a", "mon"), ("a", None), (None, "tue"), ("b", "tue")], "key string, day string")
    values = quality.checked_values(model, "m", checks)
    assert "string" not in dict(values.dtypes).values()
    assert values.count() == 5
    report = {(r["check_name"], r["column_name"]): r["failures"] for r in quality.quality_report({"m": model}, checks).collect()}
    assert report == {("not_null", "key"): 1, ("unique", "key"): 1, ("not_null", "day"): 1}


def test_schema_contract_passes_on_the_built_tables(spark, sf0001):
    rows = report_jobs.schema_contract_job(spark, sf0001).collect()
    assert {r["model"] for r in rows} == {"stage_events", "stage_users", "date_spine", "daily_user_events"}
    assert all(r["ok"] for r in rows), [r for r in rows if not r["ok"]]
    assert sum(r["model"] == "daily_user_events" for r in rows) == 10


def test_schema_contract_refuses_a_mismatch(spark):
    df = spark.createDataFrame([("a", 1)], "event_id string, event_name int")
    contract = [("event_id", "string"), ("event_name", "string"), ("user_id", "string")]
    with pytest.raises(Exception):
        quality.enforce_contract(df, contract, "stage_events")
    rows = quality.contract_rows("stage_events", df, contract)
    by_col = {r[1]: r for r in rows}
    assert by_col["user_id"][3] is None and by_col["user_id"][4] is False
    assert by_col["event_name"][4] is False and by_col["event_id"][4] is True


VALIDATE_SQL = f"""
WITH r AS (SELECT x.*, s.event_at AS ts FROM raw_events x POSITIONAL JOIN ({STAGE_EVENTS_SQL}) s),
u AS (SELECT DISTINCT user_id FROM ({STAGE_USERS_SQL})),
c AS (SELECT r.* EXCLUDE (ts), list_filter([
        CASE WHEN ts IS NULL THEN 'bad_event_at' END,
        CASE WHEN event_name IS NULL OR event_name NOT IN (SELECT event_name FROM event_catalog)
             THEN 'unknown_event_name' END,
        CASE WHEN r.user_id IS NULL THEN 'null_user_id' END,
        CASE WHEN r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM u) THEN 'unknown_user' END
      ], lambda x: x IS NOT NULL) AS reasons FROM r)
SELECT * FROM c WHERE len(reasons) > 0
"""


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_validate_raw_events_quarantines_with_every_reason(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = report_jobs.validate_raw_events_job(spark, data_dir)
    con = duck(data_dir)
    assert_same_rows(spark_rows(got), duck_rows(con, VALIDATE_SQL))


def test_approx_distinct_users_is_close_to_exact(spark, sf001):
    got = {r["event_date"]: r["approx_users"] for r in report_jobs.approx_daily_distinct_users_job(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(
        con.execute(
            f"SELECT CAST(timezone('UTC', event_at) AS DATE), count(DISTINCT user_id) FROM ({STAGE_EVENTS_SQL}) "
            "WHERE event_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        # Relative standard deviation 1 %: five deviations, at least one user.
        assert abs(got[day] - n) <= max(1, 0.05 * n), (day, got[day], n)


def test_approx_quantiles_bracket_exact_ranks(spark, sf001):
    got = report_jobs.approx_events_per_user_quantiles_job(spark, sf001)
    daily = report_jobs._p(spark, sf001).daily.where(F.col("cnt_total_events") > 0)
    exact = {
        r["reporting_date"]: r
        for r in daily.groupBy("reporting_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile("cnt_total_events", 0.45).alias("lo50"),
            F.percentile("cnt_total_events", 0.55).alias("hi50"),
            F.percentile("cnt_total_events", 0.85).alias("lo90"),
            F.percentile("cnt_total_events", 0.95).alias("hi90"),
        )
        .collect()
    }
    rows = got.collect()
    assert {r["reporting_date"] for r in rows} == set(exact)
    for r in rows:
        e = exact[r["reporting_date"]]
        assert r["active_users"] == e["n"]
        assert e["lo50"] - 1 <= r["p50"] <= e["hi50"] + 1
        assert e["lo90"] - 1 <= r["p90"] <= e["hi90"] + 1


def test_validation_sorts_no_events(spark):
    """One user may have more events than a task can sort in memory."""
    events = spark.createDataFrame([("1", "log_in", "a", "2025-03-05 10:00:00", 1, None), ("2", "log_in", None, "never", 1, None)], RAW_EVENTS_SCHEMA)
    users = spark.createDataFrame([("a",), ("a",)], "user_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = validate_raw_events(events, ["log_in"], users)
        assert {r["event_id"]: r["reasons"] for r in checked.collect()} == {"1": [], "2": ["bad_event_at", "null_user_id"]}
        assert "Sort " not in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_events_of_known_users_are_found_without_sorting(spark):
    rows = [("a", "log_in", 5), ("a", "log_in", 7), ("b", "log_in", 5), (None, "log_in", 5), ("a", "log_in", None)]
    staged = spark.createDataFrame(rows, "user_id string, event_name string, at long").selectExpr("user_id", "event_name", "timestamp_seconds(at) AS event_at")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = usage.known_user_events(staged, spark.createDataFrame([("a",), ("a",), ("c",)], "user_id string"))
        assert [(r["user_id"], r["events"]) for r in known.collect()] == [("a", 2)]
        assert "Sort " not in known._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
