"""The engagement pipeline as one composable plan.

``EngagementPipeline`` wires staging, the daily table, first-week features and
the engagement mart for one data folder and analysis period. Every property is
a lazy DataFrame; Catalyst sees the whole chain and optimizes it as one plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.catalog import catalog_names
from cohortlens.operators import activity, features, staging
from cohortlens.session import prepare
from cohortlens.sources.raw import RawTables

# The analysis period of the event data set, end exclusive.
PERIOD_START = dt.date(2025, 3, 3)
PERIOD_END = dt.date(2025, 4, 9)
FIRST_WINDOW_DAYS = 7


@dataclass
class EngagementPipeline:
    spark: SparkSession
    data_dir: str
    start: dt.date = PERIOD_START
    end: dt.date = PERIOD_END
    invalid_label: str = "drop"
    days: int = FIRST_WINDOW_DAYS
    events_override: list[str] | None = field(default=None)

    def __post_init__(self) -> None:
        prepare(self.spark)

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.data_dir)

    @cached_property
    def events(self) -> list[str]:
        if self.events_override is not None:
            return list(self.events_override)
        return catalog_names(self.raw.event_catalog)

    @property
    def stage_events(self) -> DataFrame:
        return staging.stage_events(self.raw.raw_events)

    @property
    def stage_users(self) -> DataFrame:
        return staging.stage_users(self.raw.user_attributes, self.raw.platform_sources, self.invalid_label)

    @property
    def daily(self) -> DataFrame:
        return activity.daily_user_events(
            self.raw.raw_events, self.stage_users, self.events, self.start, self.end
        )

    def first_week(self, daily: DataFrame | None = None) -> DataFrame:
        """First-week features, from a daily table if there is one, else from the events."""
        if daily is not None:
            return features.first_week_features(daily, self.events, self.days)
        return features.first_week_usage(self.raw.raw_events, self.stage_users, self.events, self.start, self.end, self.days)

    def engagement(self, daily: DataFrame | None = None) -> DataFrame:
        return features.early_engagement(self.first_week(daily), self.stage_users, self.events, self.days)
