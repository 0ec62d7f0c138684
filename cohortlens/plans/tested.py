"""Builds that test every model before the models that depend on it.

A model is written as a draft. Only when it matches its contract and passes its
checks do readers get it; otherwise they keep its former version, and whatever
depends on it is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import activity, features, quality
from cohortlens.plans.gated import valid_rows
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.warehouse import Warehouse
from cohortlens.sources import tables
from cohortlens.sources.tables import VersionedTable

Models = dict[str, DataFrame]


@dataclass(frozen=True)
class Model:
    """A published relation, the models it is made from, and how."""

    namespace: str
    name: str
    needs: tuple[str, ...]
    make: Callable[[EngagementPipeline, Models], DataFrame]


def daily(p: EngagementPipeline, made: Models) -> DataFrame:
    counts = activity.count_events_by_day(made["stage_events"], p.events)
    return activity.fill_days(counts, made["stage_users"], p.events, p.start, p.end)


# Each model stands after those it needs.
DERIVED = [
    Model("intermediate", "date_spine", (), lambda p, made: activity.date_spine(p.spark, p.start, p.end)),
    Model("intermediate", "daily_user_events", ("stage_events", "stage_users", "date_spine"), daily),
    Model("intermediate", "first_week_features", ("daily_user_events",), lambda p, made: p.first_week(made["daily_user_events"])),
    Model(
        "onboarding", "early_engagement", ("first_week_features", "stage_users"),
        lambda p, made: features.early_engagement(made["first_week_features"], made["stage_users"], p.events, p.days),
    ),
    Model("core", "dim_users", ("stage_users",), lambda p, made: features.dim_users(made["stage_users"])),
    Model("core", "fact_events", ("stage_events",), lambda p, made: features.fact_events(made["stage_events"])),
    Model("core", "fact_daily_user_events", ("daily_user_events",), lambda p, made: features.fact_daily_user_events(made["daily_user_events"], p.events)),
]


@dataclass
class TestedBuild:
    """Builds below one folder; each goes on from the versions that earlier ones published."""

    p: EngagementPipeline
    root: str
    # What the last build made, published or not: a check's ``failing_rows`` reads it.
    drafts: Models = field(default_factory=dict)

    def store(self, name: str) -> VersionedTable:
        return VersionedTable(self.p.spark, f"{self.root}/models/{name}")

    def failures(self, name: str, draft: DataFrame) -> int:
        """How many contract columns or checks of a model fail."""
        contract = quality.declared_contracts(self.p.events).get(name)
        if broken := [row for row in quality.contract_rows(name, draft, contract or []) if contract and not row[4]]:
            return len(broken)
        checks = [c for c in quality.declared_checks(self.p.events) if c.model == name]
        return quality.quality_report(self.drafts, checks).where("failures > 0").count()

    def run(self, users: DataFrame, events: DataFrame) -> list[tuple[str, str, int | None, int | None]]:
        """Build all models from staged ``users`` and ``events``.

        Returns for each model its name, ``pass``, ``fail`` or ``skip``, the number of
        failed checks and the rows that readers now find, None if there never were any.
        """
        spark, self.drafts, status, log = self.p.spark, {}, {}, []
        staged = [Model("staging", "stage_users", (), lambda p, made: users), Model("staging", "stage_events", (), lambda p, made: events)]
        for model in [*staged, *DERIVED]:
            store, failed = self.store(model.name), None
            if all(status[name] == "pass" for name in model.needs):
                made = model.make(self.p, self.drafts)
                info = store.draft(made)
                self.drafts[model.name] = spark.read.schema(made.schema).parquet(info["path"])
                failed = self.failures(model.name, self.drafts[model.name])
                if not failed:
                    store.switch(info)
                    tables.register_external(spark, model.namespace, model.name, info["path"], made.schema, self.root)
            status[model.name] = "skip" if failed is None else "fail" if failed else "pass"
            published = store.read()
            log.append((model.name, status[model.name], failed, None if published is None else published.count()))
        return log


def tested_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A build from valid rows only, then one from all rows, on the tables of the first."""
    p = EngagementPipeline(spark, data_dir)
    wh = Warehouse.fresh(spark, "tested_build")
    build = TestedBuild(p, wh.root)
    rows = [(1, *row) for row in build.run(*valid_rows(p, wh))]
    rows += [(2, *row) for row in build.run(p.stage_users, p.stage_events)]
    return spark.createDataFrame(rows, "build int, model string, status string, failed_checks bigint, published_rows bigint")
