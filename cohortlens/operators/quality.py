"""Declarative data checks, schema contracts and source freshness.

Row-level checks return a DataFrame of failing rows and pass when it is empty.
The report counts the values of all checked columns of a table in one scan and
derives every check from these counts, for one build or for many at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cohortlens.operators.activity import daily_columns
from cohortlens.functions.catalog import count_column
from cohortlens.functions.time import utc_date


# ---------------------------------------------------------------- row checks


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """One row per repeated non-NULL value of ``col`` with its row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per disallowed non-NULL value of ``col`` with its row count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no matching ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One declared check on a model column."""

    model: str
    check_name: str
    column_name: str
    values: tuple[str, ...] = ()
    parent_model: str | None = None
    parent_field: str | None = None

    def failing_rows(self, models: dict[str, DataFrame]) -> DataFrame:
        df = models[self.model]
        if self.check_name == "not_null":
            return not_null(df, self.column_name)
        if self.check_name == "unique":
            return unique(df, self.column_name)
        if self.check_name == "accepted_values":
            return accepted_values(df, self.column_name, self.values)
        if self.check_name == "relationships":
            return relationships(df, self.column_name, models[self.parent_model], self.parent_field)
        raise ValueError(f"unknown check {self.check_name}")


# The platforms and stores a staged user may carry.
ACCEPTED_PLATFORMS = ("web", "ios", "android", "saex", "catalyst")
ACCEPTED_SOURCES = ("App Store", "Google Play", "Desktop")


def declared_checks(catalog: Sequence[str]) -> list[Check]:
    """The thirty checks declared on the staged, intermediate and published models."""
    checks = [
        Check("stage_events", "not_null", "event_id"),
        Check("stage_events", "not_null", "event_name"),
        Check("stage_events", "not_null", "event_at"),
        Check("stage_events", "unique", "event_id"),
        Check("stage_events", "accepted_values", "event_name", tuple(catalog)),
        Check("stage_events", "relationships", "user_id", parent_model="stage_users", parent_field="user_id"),
        Check("stage_users", "not_null", "user_id"),
        Check("stage_users", "not_null", "user_created_date"),
        Check("stage_users", "not_null", "creation_app_platform"),
        Check("stage_users", "not_null", "creation_app_source"),
        Check("stage_users", "not_null", "is_retained_4_weeks"),
        Check("stage_users", "unique", "user_id"),
        Check("stage_users", "accepted_values", "creation_app_platform", ACCEPTED_PLATFORMS),
        Check("stage_users", "accepted_values", "creation_app_source", ACCEPTED_SOURCES),
        Check("date_spine", "not_null", "date_day"),
        Check("date_spine", "unique", "date_day"),
        Check("daily_user_events", "not_null", "unique_key"),
        Check("daily_user_events", "not_null", "reporting_date"),
        Check("daily_user_events", "not_null", "user_id"),
        Check("daily_user_events", "unique", "unique_key"),
    ]
    for model, key in [
        ("first_week_features", "user_id"),
        ("dim_users", "user_id"),
        ("early_engagement", "user_id"),
        ("fact_events", "event_id"),
        ("fact_daily_user_events", "unique_key"),
    ]:
        checks += [Check(model, "not_null", key), Check(model, "unique", key)]
    return checks


def checked_columns(checks: Sequence[Check]) -> list[tuple[str, str]]:
    """Model and name of every checked column; its place in the list is its number."""
    return sorted({(c.model, c.column_name) for c in checks})


def hashed(value: Column) -> list[Column]:
    """96 bits that stand for a value, from two hash functions; NULL for NULL.

    Among a billion values the chance that any two share them is below one in a
    hundred billion. They take a fraction of the memory and traffic of the text.
    """
    return [F.when(value.isNotNull(), h(value)).alias(name) for h, name in ((F.xxhash64, "value"), (F.hash, "rest"))]


def checked_values(df: DataFrame, model: str, checks: Sequence[Check], build: Column | None = None) -> DataFrame:
    """One row per row of ``model`` and checked column with its hashed value, in one scan.

    ``build`` numbers the build that is the first to see a row. Where a value may be
    the parent of another model's column, it is listed under that column as well.
    A column of which only NULLs count has rows for these alone.
    """
    number = {column: n for n, column in enumerate(checked_columns(checks))}
    pairs = {(number[c.model, c.column_name], c.column_name, False) for c in checks if c.model == model}
    pairs |= {(number[c.model, c.column_name], c.parent_field, True) for c in checks if c.parent_model == model}
    compared = {number[c.model, c.column_name] for c in checks if c.check_name != "not_null"}
    listed = []
    for column, source, is_parent in sorted(pairs):
        value = F.col(source).cast("string") if column in compared else F.when(F.col(source).isNotNull(), F.lit(""))
        listed.append(F.struct(F.lit(column).alias("column"), F.lit(is_parent).alias("is_parent"), *hashed(value)))
    values = df.select((F.lit(0) if build is None else build).cast("int").alias("build"), F.inline(F.array(*listed)))
    return values.where(F.col("value").isNull() | F.col("column").isin(compared))


def rules(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    columns = checked_columns(checks)
    declared = spark.createDataFrame(
        [(columns.index((c.model, c.column_name)), c.model, c.check_name, c.column_name, list(c.values)) for c in checks],
        "column int, model string, check_name string, column_name string, accepted array<string>",
    )
    return declared.withColumn("accepted", F.transform("accepted", lambda value: hashed(value)[0]))


def new_failures(before: Column | int = 0) -> Column:
    """What ``n`` new rows of a value add to a check, of which ``before`` rows were there."""
    check, n, before = F.col("check_name"), F.col("n"), F.lit(before)
    return (
        F.when(F.col("value").isNull(), F.when(check == "not_null", n))
        .when((check == "relationships") & ~F.col("has_parent"), n)
        .when((check == "unique") & (before < 2) & (before + n >= 2), 1)
        .when((check == "accepted_values") & (before == 0) & (n > 0) & ~F.array_contains("accepted", F.col("value")), 1)
    )


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def quality_report(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count and pass/fail status per check; each model is scanned once for all its checks."""
    needed = {c.model for c in checks} | {c.parent_model for c in checks if c.parent_model}
    values = reduce(DataFrame.unionByName, (checked_values(models[name], name, checks) for name in sorted(needed)))
    counts = values.groupBy("column", "value", "rest").agg(F.count_if(~F.col("is_parent")).alias("n"), F.bool_or("is_parent").alias("has_parent"))
    declared = F.broadcast(rules(counts.sparkSession, checks))
    key = ["model", "check_name", "column_name"]
    failures = F.coalesce(F.sum(new_failures()), F.lit(0)).cast("bigint").alias("failures")
    found = counts.join(declared, "column").groupBy(*key).agg(failures)
    # A model without rows has no values, and passes.
    return with_status(declared.select(*key).join(found, key, "left").select(*key, F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures")))


def failure_history(values: DataFrame, checks: Sequence[Check], builds: int) -> DataFrame:
    """Failures of every check after each of ``builds`` builds, from the checked values of all models.

    Rows stay once a build has seen them, and parents are there from the first build
    on. So a build's failures are those of the build before and what its new rows
    add. Columns: model, check_name, column_name, build, failures, status.
    """
    # Both frames have one order, so that the counts are sorted once.
    ordered = Window.partitionBy("column", "value", "rest").orderBy("build")
    earlier, every = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = values.groupBy("column", "value", "rest", "build").agg(F.count_if(~F.col("is_parent")).alias("n"), F.bool_or("is_parent").alias("parent"))
    counts = counts.select("*", F.bool_or("parent").over(every).alias("has_parent"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    declared = rules(values.sparkSession, checks)
    key = ["model", "check_name", "column_name"]
    added = counts.join(F.broadcast(declared), "column").groupBy(*key, "build").agg(F.sum(new_failures(F.col("before"))).alias("added"))
    nights = declared.select(*key, F.explode(F.sequence(F.lit(0), F.lit(builds - 1))).alias("build"))
    so_far = F.sum("added").over(Window.partitionBy(*key).orderBy("build"))
    failures = F.coalesce(so_far, F.lit(0)).cast("bigint").alias("failures")
    return with_status(nights.join(added, [*key, "build"], "left").select(*key, "build", failures))


def null_value_failures(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """NULL counts for the not-null checks, as ``model, column, null_rows``."""
    only = [c for c in checks if c.check_name == "not_null"]
    return quality_report(models, only).select(
        "model", F.col("column_name").alias("column"), F.col("failures").alias("null_rows")
    )


# ---------------------------------------------------------- schema contracts

TYPE_NAMES = {
    T.StringType: "string",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
    T.BooleanType: "boolean",
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.DoubleType: "double",
}


def type_name(dtype: T.DataType) -> str:
    for cls, name in TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString()


def parse_contract(text: str) -> list[tuple[str, str]]:
    """'a string, b date' to [('a', 'string'), ('b', 'date')]."""
    pairs = []
    for part in text.split(","):
        name, dtype = part.strip().rsplit(" ", 1)
        pairs.append((name.strip(), dtype.strip()))
    return pairs


def declared_contracts(catalog: Sequence[str]) -> dict[str, list[tuple[str, str]]]:
    """The enforced column contracts of the four contracted models."""
    daily = [("unique_key", "string"), ("reporting_date", "date"), ("user_id", "string"), ("cnt_total_events", "bigint")]
    daily += [(count_column(e), "bigint") for e in catalog]
    return {
        "stage_events": parse_contract("event_id string, event_name string, user_id string, event_at timestamp"),
        "stage_users": parse_contract(
            "user_id string, user_created_date date, creation_app_platform string, "
            "creation_app_source string, is_retained_4_weeks boolean"
        ),
        "date_spine": parse_contract("date_day date"),
        "daily_user_events": daily,
    }


def contract_rows(model: str, df: DataFrame, contract: list[tuple[str, str]]) -> list[tuple]:
    """Compare a produced schema with a contract; names case-insensitive, order ignored."""
    declared = {n.lower(): (n, t) for n, t in contract}
    produced = {f.name.lower(): (f.name, type_name(f.dataType)) for f in df.schema.fields}
    rows = []
    for key in list(declared) + [k for k in produced if k not in declared]:
        name = declared.get(key, produced.get(key))[0]
        expected = declared[key][1] if key in declared else None
        actual = produced[key][1] if key in produced else None
        rows.append((model, name, expected, actual, expected is not None and expected == actual))
    return rows


CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class ContractViolation(ValueError):
    """A table does not match its declared column contract."""


def enforce_contract(df: DataFrame, contract: list[tuple[str, str]], model: str = "table") -> DataFrame:
    """Refuse a table whose columns differ from the contract; return it in contract order."""
    bad = [r for r in contract_rows(model, df, contract) if not r[4]]
    if bad:
        raise ContractViolation(f"{model} breaks its contract: {bad}")
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[n.lower()]).alias(n) for n, _ in contract])


def schema_contract(spark: SparkSession, models: dict[str, DataFrame], contracts: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """One row per declared or produced column of each contracted model."""
    rows = []
    for model, contract in contracts.items():
        rows += contract_rows(model, models[model], contract)
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


# --------------------------------------------------------------- freshness


def grade_age(age_seconds, warn_after: float, error_after: float):
    """Status column: error without rows or past ``error_after``, warn past ``warn_after``."""
    return (
        F.when(age_seconds.isNull() | (age_seconds > F.lit(error_after)), F.lit("error"))
        .when(age_seconds > F.lit(warn_after), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def event_freshness(
    staged_events: DataFrame,
    as_of: dt.datetime,
    warn_after: float = 3600.0,
    error_after: float = 7200.0,
    source: str = "raw_events",
) -> DataFrame:
    """Freshness of the event source at ``as_of``.

    Only rows loaded by ``as_of`` and dated on the day of ``as_of`` are
    considered (the same-day filter); the age is ``as_of`` minus the newest
    event time.
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    kept = staged_events.where(
        F.col("event_at").isNotNull()
        & (F.col("loaded_at") <= as_of_lit)
        & (F.datediff(utc_date(as_of_lit), utc_date("event_at")) < 1)
    )
    newest = kept.agg(F.max("event_at").alias("newest"))
    age = F.unix_micros(as_of_lit) / 1e6 - F.unix_micros(F.col("newest")) / 1e6
    return newest.select(
        F.lit(source).alias("source"),
        as_of_lit.alias("as_of"),
        "newest",
        age.cast("double").alias("age_seconds"),
    ).withColumn("status", grade_age(F.col("age_seconds"), warn_after, error_after))


def freshness_timeline(
    staged_events: DataFrame,
    load_batches: DataFrame,
    warn_after: float = 3600.0,
    error_after: float = 7200.0,
) -> DataFrame:
    """Event freshness graded at every load batch's time.

    At time ``t`` the kept events are those loaded by ``t`` dated on or after
    the UTC day of ``t``. Their newest time is the newest time of everything
    loaded by ``t`` when that lies on or after midnight of ``t``'s day, and
    none otherwise. So the events reduce to one maximum per load time (one row
    per load, however large the batches) and a running maximum over load
    times answers every batch; the window runs over that small per-load
    aggregate only.
    """
    per_load = (
        staged_events.where(F.col("event_at").isNotNull())
        .groupBy("loaded_at")
        .agg(F.max("event_at").alias("load_max"))
        .select(
            F.col("loaded_at").alias("at"),
            F.lit(0).alias("kind"),
            "load_max",
            F.lit(None).cast("bigint").alias("batch_id"),
        )
    )
    batches = load_batches.select(
        F.col("loaded_at").alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("timestamp").alias("load_max"),
        "batch_id",
    )
    running = Window.orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = (
        per_load.unionByName(batches)
        .withColumn("seen_max", F.max("load_max").over(running))
        .where(F.col("kind") == 1)
    )
    midnight = F.date_trunc("day", F.col("at"))
    newest = F.when(F.col("seen_max") >= midnight, F.col("seen_max"))
    out = timeline.select("batch_id", F.col("at").alias("as_of"), newest.alias("newest"))
    age = F.unix_micros(F.col("as_of")) / 1e6 - F.unix_micros(F.col("newest")) / 1e6
    return out.withColumn("age_seconds", age.cast("double")).withColumn(
        "status", grade_age(F.col("age_seconds"), warn_after, error_after)
    )


def user_freshness(
    created_dates: DataFrame,
    as_of: dt.datetime,
    warn_after: float = 86400.0,
    error_after: float = 172800.0,
    source: str = "user_attributes",
) -> DataFrame:
    """Freshness of the user source by its newest creation date (midnight UTC)."""
    as_of_lit = F.lit(as_of).cast("timestamp")
    newest = created_dates.agg(F.max("user_created_date").alias("newest_date"))
    newest_ts = F.col("newest_date").cast("timestamp")
    age = F.unix_micros(as_of_lit) / 1e6 - F.unix_micros(newest_ts) / 1e6
    return newest.select(
        F.lit(source).alias("source"),
        as_of_lit.alias("as_of"),
        newest_ts.alias("newest"),
        age.cast("double").alias("age_seconds"),
    ).withColumn("status", grade_age(F.col("age_seconds"), warn_after, error_after))


def daily_contract(catalog: Sequence[str]) -> list[tuple[str, str]]:
    return declared_contracts(catalog)["daily_user_events"]


__all__ = [
    "Check",
    "ContractViolation",
    "accepted_values",
    "daily_columns",
    "declared_checks",
    "declared_contracts",
    "enforce_contract",
    "event_freshness",
    "freshness_timeline",
    "not_null",
    "null_value_failures",
    "quality_report",
    "relationships",
    "schema_contract",
    "unique",
    "user_freshness",
]
