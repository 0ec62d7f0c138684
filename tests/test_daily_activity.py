"""How the daily table and the jobs around it grow with their input."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators.activity import daily_user_events
from cohortlens.operators.staging import stage_events


def test_days_are_generated_after_the_join(spark):
    """A filter on the counts must not send one row per user and day to the driver for a broadcast."""
    users = spark.createDataFrame([("a", dt.date(2025, 3, 4)), ("b", None), ("c", dt.date(2025, 3, 1))], "user_id string, user_created_date date")
    raw = [("1", "log_in", "a", "2025-03-05 10:00:00"), ("2", "other", "a", "2025-03-05 11:00:00"), ("3", "log_in", "a", "no time")]
    events = spark.createDataFrame(raw, "event_id string, event_name string, user_id string, event_at string")
    daily = daily_user_events(events, users, ["log_in"], dt.date(2025, 3, 3), dt.date(2025, 3, 6))
    rows = {(r["user_id"], r["reporting_date"].day): (r["cnt_total_events"], r["cnt_log_in_events"]) for r in daily.collect()}
    assert rows == {("a", 4): (0, 0), ("a", 5): (2, 1), ("c", 3): (0, 0), ("c", 4): (0, 0), ("c", 5): (0, 0)}
    plan = daily.where("cnt_total_events > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join ")
