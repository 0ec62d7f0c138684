"""Stored state and inputs that go wrong: stopped writes, late extracts, bad values, other time zones."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from cohortlens.operators.profiles import unknown_event_names
from cohortlens.plans import gated, report_jobs, sync, tested
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.report_jobs import EVENTS_FRESHNESS_AS_OF
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.csv import MalformedCsv, read_csv, write_csv
from cohortlens.sources.tables import VersionedTable
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def test_a_write_after_a_stopped_one_goes_on(spark, tmp_path, monkeypatch):
    store = VersionedTable(spark, str(tmp_path))
    store.write(spark.range(2), "a")
    with monkeypatch.context() as stopped:
        stopped.setattr("cohortlens.sources.tables.json.dumps", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write(spark.range(3), "b")
    assert store.current()["marker"] == "a" and store.read().count() == 2
    store.write(spark.range(4), "b")
    assert store.current()["version"] == 2 and store.read().count() == 4


def test_bad_csv_values_are_refused_in_any_column(spark, tmp_path):
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    (tmp_path / "rows.csv").write_text("name,n\na,1\nb,abc\n")
    with pytest.raises(MalformedCsv):
        read_csv(spark, str(tmp_path), schema)


def test_large_csv_files_are_read_in_parts(spark, tmp_path):
    """A value with a line break needs its file as a whole; any other file can be shared out."""
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    lines = [(f'a "quoted", {n}', n) for n in range(2000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for name, rows in (("plain", lines), ("broken", [*lines, ("two\nlines", -1), ("a\rb", -2)])):
            write_csv(spark.createDataFrame(rows, schema).coalesce(1), str(tmp_path / name))
            read = read_csv(spark, str(tmp_path / name), schema)
            assert sorted(map(tuple, read.collect())) == sorted(rows)
            assert (read.rdd.getNumPartitions() > 1) == (name == "plain")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_all_white_space_is_trimmed_from_event_names(spark):
    raw = spark.createDataFrame([(" Log_in\t\n", "u")], "event_name string, user_id string")
    assert unknown_event_names(raw, ["log_in"]).first()["cleaned_match"] == "log_in"


def test_stated_times_are_utc_in_any_zone(spark, monkeypatch):
    monkeypatch.setitem(os.environ, "TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(F.lit(EVENTS_FRESHNESS_AS_OF).cast("timestamp").cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-04-08 12:00:00"


def test_a_second_sync_sends_only_what_changed(spark, tmp_path):
    schema = "user_id string, days long"
    wh, store = Warehouse(spark, str(tmp_path / "root")), VersionedTable(spark, str(tmp_path / "state"))
    first = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], schema)
    assert {r["change"] for r in sync.sync(store, first, wh).collect()} == {"insert"}
    assert sync.sync(store, first, wh).count() == 0
    later = spark.createDataFrame([("a", None), ("b", None), ("c", 2), ("d", 2)], schema)
    assert sorted(map(tuple, sync.sync(store, later, wh).collect())) == [("a", "update", None), ("d", "insert", 2)]


def test_a_build_that_fails_a_check_is_not_published(spark, sf0001, tmp_path, monkeypatch):
    p, wh = EngagementPipeline(spark, sf0001), Warehouse(spark, str(tmp_path))
    report = spark.createDataFrame([("dim_users", "unique", "user_id", 1)], "model string, check_name string, column_name string, failures long")
    monkeypatch.setattr(gated.quality, "quality_report", lambda *_: report)
    with pytest.raises(gated.FailedChecks, match="dim_users"):
        gated.gated_engagement(p, wh)
    assert not (tmp_path / "onboarding").exists() and spark.table("quarantine.events").count() > 0


def test_a_failing_model_keeps_its_former_version_and_skips_its_dependents(spark, odd):
    log = {(r["build"], r["model"]): r for r in tested.tested_build_job(spark, odd).collect()}
    report = report_jobs.quality_report_job(spark, odd).where("failures > 0").groupBy("model").count().collect()
    failed = {r["model"]: r["count"] for r in report}
    first, second = ({model: r for (n, model), r in log.items() if n == build} for build in (1, 2))
    assert len(first) == len(second) == 9 and {r["status"] for r in first.values()} == {"pass"}
    assert {m: r["published_rows"] for m, r in first.items()} == {m: r["published_rows"] for m, r in second.items()}
    assert {m: second[m]["failed_checks"] for m in ("stage_events", "stage_users")} == {m: failed[m] for m in ("stage_events", "stage_users")}
    assert [second[m]["status"] for m in ("date_spine", "daily_user_events", "early_engagement", "dim_users")] == ["pass", "skip", "skip", "skip"]
