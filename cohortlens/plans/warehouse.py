"""A warehouse folder: where the stored tables of one build live.

The root is passed in; jobs take it from the shared folder of the cluster
(``spark.checkpoint.dir``). Views are catalog views; tables are Parquet
folders registered in their namespace.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.functions.time import parse_date_prefix_sql, parse_event_time_sql
from cohortlens.operators.activity import daily_columns, with_derived_keys, without_derived_keys
from cohortlens.operators.quality import daily_contract, declared_contracts, enforce_contract
from cohortlens.session import run_dir
from cohortlens.sources import tables
from cohortlens.sources.raw import RAW_SCHEMAS

CORE_VIEWS = {
    "dim_users": "SELECT user_id, user_created_date, creation_app_platform, creation_app_source, is_retained_4_weeks FROM staging.stage_users",
    "fact_events": "SELECT event_id, event_name, user_id, event_at FROM staging.stage_events",
}


def stage_events_sql(raw: str) -> str:
    return f"SELECT event_id, event_name, user_id, {parse_event_time_sql('event_at')} AS event_at FROM {raw}"


def stage_users_sql(raw_users: str, raw_platforms: str, invalid_label: str = "drop") -> str:
    keep = "user_retained_4_weeks IN (0, 1)" if invalid_label == "drop" else "user_retained_4_weeks IS NOT NULL"
    return f"""
SELECT u.user_id,
       {parse_date_prefix_sql('u.user_created_on')} AS user_created_date,
       u.creation_app_platform,
       p.creation_app_source,
       u.user_retained_4_weeks <> 0 AS is_retained_4_weeks
FROM (SELECT DISTINCT * FROM {raw_users} WHERE {keep}) u
LEFT JOIN (SELECT creation_app_platform, first(creation_app_source) AS creation_app_source
           FROM {raw_platforms} GROUP BY creation_app_platform) p
  ON p.creation_app_platform = u.creation_app_platform
"""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new warehouse below the session's shared folder."""
        return cls(spark, run_dir(spark, name))

    def path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def view(self, df: DataFrame, name: str) -> DataFrame:
        return tables.publish_view(df, name)

    def table(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Replace ``namespace.name`` with ``df``; returns a reader of the stored rows."""
        return tables.publish_table(df, namespace, name, self.root)

    def stored(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Write ``df`` once without publishing it; returns a reader of the stored rows."""
        path = self.path(namespace, name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def catalog_view(self, namespace: str, name: str, sql: str) -> DataFrame:
        """Publish a view; one whose model has a contract is checked against it first."""
        contract = declared_contracts([]).get(name)
        if contract:
            enforce_contract(self.spark.sql(sql), contract, name)
        return tables.publish_sql_view(self.spark, namespace, name, sql, self.root)

    def stage(self, data_dir: str, invalid_label: str = "drop", loaded_by: dt.datetime | None = None) -> None:
        """Register the raw tables of ``data_dir`` and the staging views over them.

        With ``loaded_by`` the staged events are those loaded by that time.
        """
        for name, schema in RAW_SCHEMAS.items():
            tables.register_external(self.spark, "raw", name, f"{data_dir.rstrip('/')}/{name}.parquet", schema, self.root)
        events = stage_events_sql("raw.raw_events")
        if loaded_by is not None:
            micros = (loaded_by - dt.datetime.fromtimestamp(0, dt.timezone.utc)) // dt.timedelta(microseconds=1)
            events += f" WHERE loaded_at <= timestamp_micros({micros})"
        self.catalog_view("staging", "stage_events", events)
        self.catalog_view("staging", "stage_users", stage_users_sql("raw.user_attributes", "raw.platform_sources", invalid_label))

    def core_view(self, name: str) -> DataFrame:
        """Publish a view of the core namespace over the staging views."""
        return self.catalog_view("core", name, CORE_VIEWS[name])

    def daily_schema(self, events: Sequence[str]) -> T.StructType:
        fields = [
            T.StructField("unique_key", T.StringType()),
            T.StructField("reporting_date", T.DateType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("cnt_total_events", T.LongType()),
        ] + [T.StructField(c, T.LongType()) for c in daily_columns(events)[4:]]
        return T.StructType(fields)

    def write_daily(self, df: DataFrame, events: Sequence[str], path: str | None = None) -> str:
        """Check the daily table against its contract and store it by date."""
        target = path or self.path("intermediate", "daily_user_events")
        checked = enforce_contract(df, daily_contract(events), "daily_user_events")
        tables.write_by_date(tables.gathered(without_derived_keys(checked)), target)
        return target

    def read_daily(self, events: Sequence[str], path: str | None = None) -> DataFrame:
        """The stored daily table in contract column order."""
        target = path or self.path("intermediate", "daily_user_events")
        return with_derived_keys(self.spark.read.schema(self.daily_schema(events)).parquet(target)).select(*daily_columns(events))
