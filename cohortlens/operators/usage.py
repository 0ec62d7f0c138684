"""Usage and retention analytics over the daily table, staged events and the mart.

All reports are distributed aggregations. Per-user windows only run over the
daily table (at most one row per user and day) or over per-hour session
fragments, never over a user's raw events, so an automated account with a
large share of all events does not end up in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.catalog import all_feature_columns, count_column, feature_columns
from cohortlens.functions.time import utc_date
from cohortlens.operators.activity import date_spine

SESSION_GAP_SECONDS = 30 * 60


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _active() -> Column:
    return F.col("cnt_total_events") > 0


# ------------------------------------------------------------ active users


def daily_active_users(daily: DataFrame) -> DataFrame:
    """Per reporting date: tracked rows, active users, events and new users."""
    per_day = daily.groupBy("reporting_date").agg(
        F.count(F.lit(1)).alias("tracked_users"),
        F.count_if(_active()).alias("active_users"),
        F.sum("cnt_total_events").alias("events"),
    )
    first_days = (
        daily.groupBy("user_id")
        .agg(F.min("reporting_date").alias("reporting_date"))
        .groupBy("reporting_date")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return per_day.join(first_days, "reporting_date", "left").select(
        "reporting_date",
        "tracked_users",
        "active_users",
        F.col("events").cast("bigint").alias("events"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
    )


def rolling_active_users(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per period day: DAU, 7-day and 28-day distinct active users, stickiness.

    Each active day ``a`` of a user covers days ``a .. a + width - 1`` up to the
    user's next active day, so a user's cover intervals never overlap. Summing
    +1 at interval starts and -1 after their ends over days counts each user
    once per covered day; no rows are multiplied by the window width. The daily
    table is read once for all three counts.

    The per-day deltas form a table with one row per day; only its running
    sum runs in one task, and its size is bounded by the calendar.
    """
    order = Window.partitionBy("user_id").orderBy("reporting_date")
    active = daily.where(_active()).select("reporting_date", F.lead("reporting_date").over(order).alias("next"))

    def delta(day: Column, dau: int, wau: int, mau: int) -> Column:
        return F.struct(day.alias("day"), F.lit(dau).alias("dau"), F.lit(wau).alias("wau"), F.lit(mau).alias("mau"))

    def stop(width: int) -> Column:
        # least() leaves out the NULL after a user's last active day.
        return F.least(F.date_add("reporting_date", width), F.col("next"))

    deltas = active.select(F.inline(F.array(delta(F.col("reporting_date"), 1, 1, 1), delta(stop(7), 0, -1, 0), delta(stop(28), 0, 0, -1))))
    per_day = deltas.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("dau", "wau", "mau")])
    spine = date_spine(daily.sparkSession, start - dt.timedelta(days=28), end).withColumnRenamed("date_day", "day")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = spine.join(per_day, "day", "left").select(
        F.col("day").alias("reporting_date"),
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("wau", F.lit(0))).over(running).cast("bigint").alias("wau"),
        F.sum(F.coalesce("mau", F.lit(0))).over(running).cast("bigint").alias("mau"),
    )
    period = cover.where((F.col("reporting_date") >= F.lit(start)) & (F.col("reporting_date") < F.lit(end)))
    return period.withColumn("stickiness", ratio(F.col("dau"), F.col("mau")))


# ----------------------------------------------------------------- cohorts


def _cohort_users(users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return users.where(
        (F.col("user_created_date") >= F.lit(start)) & (F.col("user_created_date") < F.lit(end))
    ).select("user_id", "user_created_date")


def cohort_retention_curve(daily: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of each sign-up-day cohort active on each day after sign-up."""
    cohort = _cohort_users(users, start, end)
    sizes = cohort.groupBy(F.col("user_created_date").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    last = F.lit(end - dt.timedelta(days=1))
    grid = sizes.select(
        "cohort_date",
        "cohort_users",
        F.explode(F.sequence(F.lit(0), F.datediff(last, F.col("cohort_date")))).alias("day_number"),
    )
    active = (
        daily.where(_active())
        .select("user_id", "reporting_date")
        .join(cohort, "user_id")
        .groupBy(
            F.col("user_created_date").alias("cohort_date"),
            F.datediff("reporting_date", "user_created_date").alias("day_number"),
        )
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    out = grid.join(active, ["cohort_date", "day_number"], "left")
    return out.select(
        "cohort_date",
        F.col("day_number").cast("int").alias("day_number"),
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        ratio(F.coalesce("active_users", F.lit(0)), F.col("cohort_users")).alias("active_share"),
    )


def weekly_cohort_retention(daily: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Share of each sign-up-week cohort (Monday weeks) active in each following week."""
    cohort = _cohort_users(users, start, end).withColumn(
        "cohort_week", F.date_trunc("week", F.col("user_created_date")).cast("date")
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    rows = daily.select("user_id", "reporting_date", "cnt_total_events").join(cohort, "user_id")
    per_user_week = rows.groupBy(
        "cohort_week",
        F.floor(F.datediff("reporting_date", "user_created_date") / 7).cast("int").alias("week_number"),
        "user_id",
    ).agg(F.max(_active()).alias("active"))
    weeks = per_user_week.groupBy("cohort_week", "week_number").agg(F.count_if("active").alias("active_users"))
    out = weeks.join(sizes, "cohort_week")
    return out.select(
        "cohort_week",
        "week_number",
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.col("active_users").cast("bigint").alias("active_users"),
        ratio(F.col("active_users"), F.col("cohort_users")).alias("active_share"),
    )


# ---------------------------------------------------------------- sessions


def known_user_events(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Timed events of staged users, folded to one row per user, minute and event name.

    The fold comes before the join, so what an account adds to it is bounded by
    the time it was active, not by how many events it sent. Tasks of the join keep
    user ids in memory, not events. Columns: user_id, event_name, first_at,
    last_at and events.
    """
    ids = users.select("user_id").distinct()
    folded = (
        staged.where(F.col("event_at").isNotNull())
        .groupBy("user_id", F.date_trunc("minute", "event_at").alias("minute"), "event_name")
        .agg(F.min("event_at").alias("first_at"), F.max("event_at").alias("last_at"), F.count(F.lit(1)).alias("events"))
    )
    return folded.drop("minute").join(ids.hint("shuffle_hash"), "user_id", "left_semi")


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's folded events into sessions more than ``gap_seconds`` apart.

    Exact for gaps of a minute or more: events of one minute are never parted.
    """
    if gap_seconds < 60:
        raise ValueError("sessions need a gap of a minute or more")
    ordered = Window.partitionBy("user_id").orderBy("first_at", "last_at", "event_name")
    before = F.max("last_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    waited = F.unix_micros("first_at") - F.unix_micros(before)
    starts = F.when(waited <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = events.withColumn("starts", starts).withColumn(
        "session", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    by_name = numbered.groupBy("user_id", "session", "event_name").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("events").alias("events")
    )
    return by_name.groupBy("user_id", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.count("event_name").alias("distinct_names"),
    ).drop("session")


def session_stats_daily(sessions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions, distinct users, mean length and mean events per session-start day."""
    day = utc_date("session_start")
    dur = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return (
        sessions.where((day >= F.lit(start)) & (day < F.lit(end)))
        .groupBy(day.alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.avg(dur).alias("mean_duration_seconds"),
            F.avg("events").alias("mean_events"),
        )
    )


# ------------------------------------------------------------ event volume


def session_stats_by_platform(sessions: DataFrame, users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions, distinct users, mean length and mean events per session-start day and sign-up platform.

    Sessions are first folded to one row per user and day, so a user with
    very many sessions reaches the join with the user table as at most one
    row per day; the platform side is one row per user.
    """
    platform = users.groupBy("user_id").agg(F.min("creation_app_platform").alias("creation_app_platform"))
    day = utc_date("session_start")
    dur = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    per_user_day = (
        sessions.where((day >= F.lit(start)) & (day < F.lit(end)))
        .groupBy("user_id", day.alias("session_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(dur).alias("dur"), F.sum("events").alias("ev"))
    )
    return (
        per_user_day.join(platform, "user_id", "left")
        .groupBy("session_date", "creation_app_platform")
        .agg(
            F.sum("n").cast("bigint").alias("sessions"),
            F.count(F.lit(1)).alias("users"),
            (F.sum("dur") / F.sum("n")).alias("mean_duration_seconds"),
            (F.sum("ev") / F.sum("n")).alias("mean_events"),
        )
    )


def hourly_event_volume(staged: DataFrame, events: Sequence[str]) -> DataFrame:
    """Events and distinct users per UTC hour and event group (catalog name or 'other')."""
    group = F.when(F.col("event_name").isin(*events), F.col("event_name")).otherwise(F.lit("other"))
    return (
        staged.where(F.col("event_at").isNotNull())
        .groupBy(F.date_trunc("hour", "event_at").alias("event_hour"), group.alias("event_group"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def _unpivot_events(df: DataFrame, id_cols: list[str], events: Sequence[str], col_of) -> DataFrame:
    stack = "stack({n}, {args}) as (event_name, value)".format(
        n=len(events), args=", ".join(f"'{e}', `{col_of(e)}`" for e in events)
    )
    return df.select(*id_cols, F.expr(stack))


def event_mix_by_platform(daily: DataFrame, users: DataFrame, events: Sequence[str]) -> DataFrame:
    """Per store source and catalog event: events, users with one, share of the source's events."""
    per_user = (
        daily.join(users.select("user_id", "creation_app_source"), "user_id")
        .groupBy("creation_app_source", "user_id")
        .agg(*[F.sum(count_column(e)).alias(count_column(e)) for e in events])
    )
    long = _unpivot_events(per_user, ["creation_app_source", "user_id"], events, count_column)
    mix = long.groupBy("creation_app_source", "event_name").agg(
        F.sum("value").cast("bigint").alias("events"),
        F.count_if(F.col("value") > 0).alias("users"),
    )
    total = Window.partitionBy("creation_app_source")
    return mix.withColumn("share", ratio(F.col("events"), F.sum("events").over(total)))


def top_active_users(events: DataFrame, start: dt.date, end: dt.date, k: int = 100) -> DataFrame:
    """The ``k`` users with most events in the period; ties by user id.

    A global top-k: each task keeps its own best ``k`` and only those are merged.
    """
    day = utc_date("first_at")
    counts = (
        events.where((day >= F.lit(start)) & (day < F.lit(end)))
        .groupBy("user_id")
        .agg(F.sum("events").alias("events"))
    )
    top = counts.orderBy(F.desc("events"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "events")


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """First and last event time, events and distinct active UTC days per user."""
    return events.groupBy("user_id").agg(
        F.min("first_at").alias("first_event_at"),
        F.max("last_at").alias("last_event_at"),
        F.sum("events").alias("events"),
        F.count_distinct(utc_date("first_at")).alias("active_days"),
    )


# ------------------------------------------------------- per-user activity


def activity_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive active days, its first day and active days per user."""
    order = Window.partitionBy("user_id").orderBy("reporting_date")
    active = daily.where(_active()).select("user_id", "reporting_date")
    runs = (
        active.withColumn("grp", F.date_sub("reporting_date", F.row_number().over(order)))
        .groupBy("user_id", "grp")
        .agg(F.count(F.lit(1)).alias("len"), F.min("reporting_date").alias("run_start"))
    )
    best = runs.groupBy("user_id").agg(
        F.max("len").cast("int").alias("longest_streak"),
        F.min_by("run_start", F.struct(-F.col("len"), F.col("run_start"))).alias("streak_start"),
        F.sum("len").alias("active_days"),
    )
    users = daily.select("user_id").distinct()
    return users.join(best, "user_id", "left").select(
        "user_id",
        F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        "streak_start",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
    )


def inactivity_gaps(daily: DataFrame, as_of_day: dt.date) -> DataFrame:
    """Longest silence between two active days and days since the last active day."""
    order = Window.partitionBy("user_id").orderBy("reporting_date")
    active = daily.where(_active()).select("user_id", "reporting_date")
    gaps = active.withColumn("prev", F.lag("reporting_date").over(order)).groupBy("user_id").agg(
        F.max(F.datediff("reporting_date", "prev") - 1).alias("longest_gap_days"),
        F.max("reporting_date").alias("last_active"),
    )
    users = daily.select("user_id").distinct()
    return users.join(gaps, "user_id", "left").select(
        "user_id",
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
        F.datediff(F.lit(as_of_day), F.col("last_active")).cast("int").alias("days_since_last_active"),
    )


def lifecycle_states(daily: DataFrame) -> DataFrame:
    """Each daily row as 'new', 'active', 'resurrected' or 'dormant'."""
    day_no = F.datediff("reporting_date", F.lit(dt.date(1970, 1, 1)))
    by_date = Window.partitionBy("user_id").orderBy("reporting_date")
    last_week = Window.partitionBy("user_id").orderBy(day_no).rangeBetween(-7, -1)
    flagged = daily.select(
        "user_id",
        "reporting_date",
        _active().alias("active"),
        F.row_number().over(by_date).alias("pos"),
        F.max(_active().cast("int")).over(last_week).alias("recent"),
    )
    state = (
        F.when(F.col("pos") == 1, F.lit("new"))
        .when(F.col("active") & (F.coalesce("recent", F.lit(0)) == 1), F.lit("active"))
        .when(F.col("active"), F.lit("resurrected"))
        .otherwise(F.lit("dormant"))
    )
    return flagged.select("user_id", "reporting_date", state.alias("state"))


def time_to_first_event(staged: DataFrame, users: DataFrame, events: Sequence[str]) -> DataFrame:
    """Hours from sign-up midnight to each user's first event of each catalog type.

    Events are reduced to their first time per (user, type, UTC day) before the
    join, so a heavy account contributes a handful of rows, not all its events.
    """
    firsts = (
        staged.where(F.col("event_at").isNotNull() & F.col("event_name").isin(*events))
        .groupBy("user_id", "event_name", utc_date("event_at").alias("day"))
        .agg(F.min("event_at").alias("day_first"))
    )
    dated = users.where(F.col("user_created_date").isNotNull()).select("user_id", "user_created_date")
    joined = firsts.join(dated, "user_id").where(F.col("day") >= F.col("user_created_date"))
    first = joined.groupBy("user_id", "event_name", "user_created_date").agg(F.min("day_first").alias("first_at"))
    midnight = F.col("user_created_date").cast("timestamp")
    hours = (F.unix_micros("first_at") - F.unix_micros(midnight)) / 3.6e9
    return first.select("user_id", "event_name", "first_at", hours.alias("hours_to_first"))


# ------------------------------------------------------- mart-level reports


def onboarding_funnel(
    engagement: DataFrame, users: DataFrame, steps: Sequence[tuple[str, str | None]], start: dt.date, end: dt.date
) -> DataFrame:
    """Users reaching each nested onboarding step; a step needs all earlier ones.

    ``steps`` lists (name, feature column); the first step has no column.
    """
    pop = engagement.join(
        users.where(
            (F.col("user_created_date") >= F.lit(start)) & (F.col("user_created_date") < F.lit(end))
        ).select("user_id"),
        "user_id",
        "left_semi",
    )
    aggs = []
    reached = F.lit(True)
    for i, (_, col) in enumerate(steps):
        if col is not None:
            reached = reached & F.coalesce(F.col(col), F.lit(False))
        aggs.append(F.count_if(reached).alias(f"s{i}"))
    counts = pop.agg(*aggs)
    stack = "stack({n}, {args}) as (step, step_name, users)".format(
        n=len(steps), args=", ".join(f"{i + 1}, '{name}', s{i}" for i, (name, _) in enumerate(steps))
    )
    out = counts.select(F.expr(stack))
    first = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return out.select(
        F.col("step").cast("int").alias("step"),
        "step_name",
        F.col("users").cast("bigint").alias("users"),
        ratio(F.col("users"), F.first("users").over(first)).alias("share_of_created"),
    )


def event_type_adoption(engagement: DataFrame, events: Sequence[str], days: int = 7) -> DataFrame:
    """Per sign-up platform and catalog event: users, adopters in the first week, rate."""
    aggs = [F.count(F.lit(1)).alias("users")] + [
        F.count_if(F.col(feature_columns(e, days)[0])).alias(f"a{i}") for i, e in enumerate(events)
    ]
    per_platform = engagement.groupBy("creation_app_platform").agg(*aggs)
    stack = "stack({n}, {args}) as (event_name, adopters)".format(
        n=len(events), args=", ".join(f"'{e}', a{i}" for i, e in enumerate(events))
    )
    return per_platform.select("creation_app_platform", "users", F.expr(stack)).select(
        "creation_app_platform",
        "event_name",
        "users",
        F.col("adopters").cast("bigint").alias("adopters"),
        ratio(F.col("adopters"), F.col("users")).alias("adoption_rate"),
    )


def retention_by_platform(engagement: DataFrame, users: DataFrame) -> DataFrame:
    """Retention rate by sign-up platform, with the platform's store source."""
    joined = engagement.select("user_id", "creation_app_platform", "is_retained_4_weeks").join(
        users.select("user_id", "creation_app_source"), "user_id", "left"
    )
    return joined.groupBy("creation_app_platform").agg(
        F.first("creation_app_source", ignorenulls=True).alias("creation_app_source"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_retained_4_weeks").alias("retained"),
    ).withColumn("retention_rate", ratio(F.col("retained"), F.col("users")))


def retention_by_cohort_week_platform(engagement: DataFrame, users: DataFrame) -> DataFrame:
    """Retention rate per sign-up week (Monday weeks) and sign-up platform.

    Shows whether a platform's retention gap holds across cohorts. Each user's
    creation date is reduced to one row per user before the join, so repeated
    user rows cannot multiply engagement rows.
    """
    created = users.groupBy("user_id").agg(F.min("user_created_date").alias("user_created_date"))
    rows = engagement.select("user_id", "creation_app_platform", "is_retained_4_weeks").join(created, "user_id", "left")
    return rows.groupBy(
        F.date_trunc("week", F.col("user_created_date")).cast("date").alias("cohort_week"), "creation_app_platform"
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_retained_4_weeks").alias("retained"),
    ).withColumn("retention_rate", ratio(F.col("retained"), F.col("users")))


def retention_by_activity_days(engagement: DataFrame, days_col: str, out_col: str = "login_days") -> DataFrame:
    """Retention rate by the number of first-week days with an event type."""
    return engagement.groupBy(F.col(days_col).alias(out_col)).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_retained_4_weeks").alias("retained"),
    ).withColumn("retention_rate", ratio(F.col("retained"), F.col("users")))


def numeric_features(events: Sequence[str], days: int = 7) -> list[str]:
    return all_feature_columns(events, days)


def cohort_profile(engagement: DataFrame, features: Sequence[str], label: str = "is_retained_4_weeks") -> DataFrame:
    """Distribution of each feature's values among retained and non-retained users."""
    stack = "stack({n}, {args}) as (feature, value)".format(
        n=len(features), args=", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    )
    long = engagement.select(F.col(label), F.expr(stack))
    counts = long.groupBy("feature", "value", label).agg(F.count(F.lit(1)).alias("users"))
    per_label = engagement.groupBy(label).agg(F.count(F.lit(1)).alias("label_rows"))
    return counts.join(F.broadcast(per_label), label, "left").select(
        "feature", "value", label, "users", ratio(F.col("users"), F.col("label_rows")).alias("share")
    )


def _pair_sums(columns: int):
    """Per-task partial sums of every column pair, for :func:`feature_correlation`.

    For each pair (a, b) over the rows where both are present: the row count,
    the sums of a and b, of their squares and of their product. One matrix
    product per Arrow batch gives all pairs at once; every task emits one row
    per pair (zeros when it saw no rows).
    """
    a_idx = [i for i in range(columns) for _ in range(i + 1, columns)]
    b_idx = [j for i in range(columns) for j in range(i + 1, columns)]

    def partial(batches):
        import numpy as np
        import pandas as pd

        g_mm = np.zeros((columns, columns))
        g_vm = np.zeros((columns, columns))
        g_sm = np.zeros((columns, columns))
        g_vv = np.zeros((columns, columns))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            present = (~np.isnan(x)).astype("float64")
            v = np.nan_to_num(x, nan=0.0)
            g_mm += present.T @ present
            g_vm += v.T @ present
            g_sm += (v * v).T @ present
            g_vv += v.T @ v
        a, b = np.array(a_idx, dtype="int32"), np.array(b_idx, dtype="int32")
        yield pd.DataFrame(
            {
                "a": a,
                "b": b,
                "n": g_mm[a, b],
                "sa": g_vm[a, b],
                "sb": g_vm[b, a],
                "saa": g_sm[a, b],
                "sbb": g_sm[b, a],
                "sab": g_vv[a, b],
            }
        )

    return partial


def feature_correlation(engagement: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair, over rows where both are present.

    One pass over the rows: each task folds its rows into per-pair sums with
    a matrix product, and a groupBy over the pairs (a few hundred rows per
    task, whatever the table size) adds them up. A wide aggregate with one
    ``corr`` per pair would give the same numbers but its plan grows with the
    square of the column count. The correlation is NULL when a pair has no
    rows or either side has no variance on the shared rows.
    """
    cols = list(columns)
    nums = engagement.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    schema = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"
    sums = (
        nums.mapInPandas(_pair_sums(len(cols)), schema)
        .groupBy("a", "b")
        .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    )
    names = F.array(*[F.lit(c) for c in cols])
    n, sa, sb = F.col("n"), F.col("sa"), F.col("sb")
    var_a = n * F.col("saa") - sa * sa
    var_b = n * F.col("sbb") - sb * sb
    cov = n * F.col("sab") - sa * sb
    corr = F.when((n > 0) & (var_a > 0) & (var_b > 0), cov / F.sqrt(var_a * var_b))
    return sums.select(
        F.element_at(names, F.col("a") + 1).alias("feature_a"),
        F.element_at(names, F.col("b") + 1).alias("feature_b"),
        n.cast("bigint").alias("rows"),
        F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).cast("double").alias("correlation"),
    )
