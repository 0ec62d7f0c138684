"""Results of the declared checks after every nightly build, all nights from one pass.

A nightly build sees the events loaded by then and the days before it. Rows only
join from build to build, so each row is numbered by the first build that has it,
and every night's failures follow from one scan of each model.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.keys import surrogate_key
from cohortlens.functions.time import parse_event_time
from cohortlens.operators import activity, quality
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources.tables import DatedTable, gathered

# The nights of the history, at 06:00 UTC each; the last events arrive before the last one.
FIRST_NIGHT, LAST_NIGHT = dt.date(2025, 3, 4), dt.date(2025, 4, 24)
BUILD_HOUR = 6

HISTORY = (
    StructType().add("run_date", "date").add("model", "string").add("check_name", "string")
    .add("column_name", "string").add("failures", "long").add("status", "string")
)


def models_by_first_build(p: EngagementPipeline, first_night: dt.date) -> dict[str, tuple[DataFrame, Column]]:
    """The checked columns of every model, each with the number of the build that first has a row."""
    shift = F.expr(f"INTERVAL {BUILD_HOUR} HOURS")
    # A row loaded at the very minute of a build belongs to that build.
    night = F.date_add(F.to_date(F.col("loaded_at") - shift - F.expr("INTERVAL 1 MICROSECOND")), 1)

    def number(date: Column) -> Column:
        return F.greatest(F.datediff(date, F.lit(first_night)), F.lit(0))

    raw = p.raw.raw_events
    events = raw.select("event_id", "event_name", "user_id", parse_event_time("event_at").alias("event_at"), number(night).alias("build"))
    users = p.stage_users
    day_seen = number(F.date_add("reporting_date", 1))
    # Adaptive execution packs the users by their own size; each becomes a row a day here, so they stay spread out.
    spread = users.repartition(int(p.spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    grid = activity.user_day_grid(spread, p.start, p.end)
    daily = grid.select(surrogate_key("reporting_date", "user_id").alias("unique_key"), "reporting_date", "user_id", day_seen.alias("build"))
    created = F.greatest("user_created_date", F.lit(p.start))
    active = users.where(F.col("user_created_date") < F.lit(p.end)).groupBy("user_id").agg(number(F.date_add(F.min(created), 1)).alias("build"))
    spine = activity.date_spine(p.spark, p.start, p.end)
    seen = F.col("build")
    return {
        "stage_events": (events, seen),
        "fact_events": (events, seen),
        "stage_users": (users, F.lit(0)),
        "dim_users": (users, F.lit(0)),
        "date_spine": (spine, number(F.date_add("date_day", 1))),
        "daily_user_events": (daily, seen),
        "fact_daily_user_events": (daily, seen),
        "first_week_features": (active, seen),
        "early_engagement": (active.join(users.select("user_id"), "user_id"), seen),
    }


def extend_check_history(p: EngagementPipeline, table: DatedTable, first_night: dt.date, last_night: dt.date) -> DataFrame:
    """Add the nights up to ``last_night`` that ``table`` lacks; stored nights stay as they are."""
    nights = (last_night - first_night).days + 1
    missing = [day for n in range(nights) if (day := first_night + dt.timedelta(days=n)) not in table.dates()]
    if missing:
        checks = quality.declared_checks(p.events)
        seen = (quality.checked_values(df, name, checks, build) for name, (df, build) in models_by_first_build(p, first_night).items())
        history = quality.failure_history(reduce(DataFrame.unionByName, seen).where(F.col("build") < nights), checks, nights)
        history = history.withColumn("run_date", F.date_add(F.lit(first_night), F.col("build"))).select(*HISTORY.names)
        table.write(gathered(history.where(F.col("run_date").isin(missing)), "run_date"))
    return table.read(HISTORY)


def quality_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check results of every night, from an empty history on."""
    p = EngagementPipeline(spark, data_dir)
    table = DatedTable(spark, Warehouse.fresh(spark, "check_history").path("checks", "history"), "run_date")
    return extend_check_history(p, table, FIRST_NIGHT, LAST_NIGHT)
