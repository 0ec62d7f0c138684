"""Check results of all nights from one pass, against a full report of single nights."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import quality
from cohortlens.plans import check_history, report_jobs
from cohortlens.plans.pipeline import PERIOD_END, EngagementPipeline
from cohortlens.sources.tables import DatedTable


def report_of_night(spark, data_dir: str, scratch, night: dt.date) -> set[tuple]:
    """The full report over what a build at 06:00 of ``night`` sees."""
    seen = scratch / night.isoformat()
    seen.mkdir()
    for name in os.listdir(data_dir):
        (seen / name).symlink_to(os.path.join(data_dir, name))
    (seen / "raw_events.parquet").unlink()
    raw = spark.read.parquet(f"{data_dir}/raw_events.parquet")
    raw.where(F.col("loaded_at") <= F.lit(f"{night} 06:00:00").cast("timestamp")).write.parquet(str(seen / "raw_events.parquet"))
    p = EngagementPipeline(spark, str(seen), end=min(night, PERIOD_END))
    return {tuple(r) for r in quality.quality_report(report_jobs.models(p), quality.declared_checks(p.events)).collect()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_nights_match_full_reports(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    history = check_history.quality_report_history_job(spark, data_dir).collect()
    assert len(history) == 52 * 30
    for night in (check_history.FIRST_NIGHT, dt.date(2025, 3, 20), check_history.LAST_NIGHT):
        found = {tuple(r)[1:] for r in history if r["run_date"] == night}
        assert found == report_of_night(spark, data_dir, tmp_path, night)


def test_later_nights_leave_stored_ones_alone(spark, sf0001, tmp_path):
    p = EngagementPipeline(spark, sf0001)
    table = DatedTable(spark, str(tmp_path), "run_date")
    first = check_history.FIRST_NIGHT
    check_history.extend_check_history(p, table, first, first + dt.timedelta(days=2))
    stored = table.dates()
    longer = check_history.extend_check_history(p, table, first, first + dt.timedelta(days=4))
    assert longer.count() == 5 * 30 and stored.items() <= table.dates().items()
    check_history.extend_check_history(p, table, first, first + dt.timedelta(days=4))
    assert table.current()["version"] == 2


def test_days_of_users_are_made_in_many_tasks(spark, sf0001):
    """However few tasks the users fit in, their days are spread over all partitions."""
    daily, _ = check_history.models_by_first_build(EngagementPipeline(spark, sf0001), check_history.FIRST_NIGHT)["daily_user_events"]
    assert daily.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
