"""Declared schemas of the raw inputs and readers that apply them.

The loader delivers untyped text; we never infer a schema. Each reader selects
only declared columns, so Parquet scans stay pruned and filters pushed down.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_at", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

USER_ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_created_on", T.StringType()),
        T.StructField("creation_app_platform", T.StringType()),
        T.StructField("user_retained_4_weeks", T.IntegerType()),
    ]
)

LABEL_EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_retained_4_weeks", T.IntegerType()),
    ]
)

LOAD_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

EVENT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("tracked_from", T.DateType()),
    ]
)

PLATFORM_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("creation_app_platform", T.StringType()),
        T.StructField("creation_app_source", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "user_attributes": USER_ATTRIBUTES_SCHEMA,
    "label_extracts": LABEL_EXTRACTS_SCHEMA,
    "load_batches": LOAD_BATCHES_SCHEMA,
    "event_catalog": EVENT_CATALOG_SCHEMA,
    "platform_sources": PLATFORM_SOURCES_SCHEMA,
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of ``data_dir`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """Lazy handles on the raw inputs of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @property
    def raw_events(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def user_attributes(self) -> DataFrame:
        return self.table("user_attributes")

    @property
    def label_extracts(self) -> DataFrame:
        return self.table("label_extracts")

    @property
    def load_batches(self) -> DataFrame:
        return self.table("load_batches")

    @property
    def event_catalog(self) -> DataFrame:
        return self.table("event_catalog")

    @property
    def platform_sources(self) -> DataFrame:
        return self.table("platform_sources")
