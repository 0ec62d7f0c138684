"""Retention model jobs: split, preprocessing, fit, scores and ranked drivers.

The model input is written once to the run folder and read back, so the
split, the statistics passes and the optimizer's iterations all start from
stored rows instead of recomputing the engagement plan.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.catalog import all_feature_columns
from cohortlens.operators import activity, features, retention, staging
from cohortlens.plans import history, history_jobs
from cohortlens.plans.pipeline import EngagementPipeline
from cohortlens.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

SPLIT_SEED = 1
TEST_SIZE = 0.2
DRIVER_THRESHOLD = 1.2
# The moment at which users without a label are scored.
SCORED_AT = dt.datetime(2025, 4, 25, tzinfo=dt.timezone.utc)


@dataclass
class ModelRun:
    spark: SparkSession
    data_dir: str
    seed: int = SPLIT_SEED
    test_size: float = TEST_SIZE

    @cached_property
    def pipeline(self) -> EngagementPipeline:
        return EngagementPipeline(self.spark, self.data_dir)

    @cached_property
    def numeric(self) -> list[str]:
        return all_feature_columns(self.pipeline.events, self.pipeline.days)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.fresh(self.spark, "retention_model")

    @cached_property
    def rows(self) -> DataFrame:
        """The stored model input: key, label, numeric features, platform."""
        data = retention.model_input(self.pipeline.engagement(), self.numeric)
        return self.warehouse.table(data, "onboarding", "model_input")

    @cached_property
    def split(self) -> DataFrame:
        split = retention.stratified_split(self.rows, seed=self.seed, test_size=self.test_size)
        return self.warehouse.table(split, "onboarding", "model_split")

    @cached_property
    def labelled(self) -> DataFrame:
        return self.rows.join(self.split, "user_id")

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("is_test")).drop("is_test")

    @cached_property
    def train_prep(self) -> retention.Preprocessing:
        return retention.fit_preprocessing(self.train, self.numeric)

    @cached_property
    def all_prep(self) -> retention.Preprocessing:
        return retention.fit_preprocessing(self.rows, self.numeric)

    @cached_property
    def train_model(self) -> retention.RetentionModel:
        return retention.fit_logistic(self.train, self.train_prep)

    @cached_property
    def all_model(self) -> retention.RetentionModel:
        return retention.fit_logistic(self.rows, self.all_prep)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80/20 split of the engagement rows, stratified by the label."""
    return ModelRun(spark, data_dir).split


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, standardized features and one-hot platform for every engaged user."""
    run = ModelRun(spark, data_dir)
    return run.all_prep.transform(run.rows)


def training_feature_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, then mean and population deviation of each feature on the training rows."""
    run = ModelRun(spark, data_dir)
    return run.train_prep.stats_frame(spark)


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient and odds ratio of the model fitted on all engaged users."""
    run = ModelRun(spark, data_dir)
    return run.all_model.coefficients(spark)


def odds_ratio_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % confidence interval of every odds ratio of the model fitted on all engaged users."""
    return retention.odds_ratio_intervals(ModelRun(spark, data_dir).all_model, spark)


def retention_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention probability and prediction for every engaged user."""
    run = ModelRun(spark, data_dir)
    return run.all_model.score(run.rows).select("user_id", "probability", "predicted")


def odds_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drivers of the training-split model, strongest first."""
    run = ModelRun(spark, data_dir)
    return retention.odds_ratios(run.train_model, spark)


@dataclass(frozen=True)
class DriverReport:
    drivers: DataFrame
    test_accuracy: float | None


def retention_drivers(spark: SparkSession, data_dir: str, threshold: float = DRIVER_THRESHOLD) -> DriverReport:
    """Ranked drivers above the impact threshold, with the held-out accuracy."""
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    run = ModelRun(spark, data_dir)
    drivers = retention.impact_filter(retention.odds_ratios(run.train_model, spark), threshold)
    acc = retention.accuracy(run.train_model.score(run.test))
    return DriverReport(drivers.select("feature", "odds_ratio"), acc)


def retention_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked drivers; the test accuracy is logged beside them."""
    report = retention_drivers(spark, data_dir)
    log.info("test accuracy %s", report.test_accuracy)
    return report.drivers


def retention_model_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test row counts and the test accuracy of the training-split model."""
    run = ModelRun(spark, data_dir)
    test_rows = run.test.count()
    acc = retention.accuracy(run.train_model.score(run.test)) if test_rows else None
    return spark.createDataFrame(
        [(run.train_model.train_rows, test_rows, acc)], "train_rows bigint, test_rows bigint, accuracy double"
    )


def users_by_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = SCORED_AT) -> DataFrame:
    """Model input of all users, labelled by the label history at ``as_of``.

    The label is NULL for users too new to have one. Users with any other label
    than 0 and 1 are left out, and the label of the user table is not used.
    """
    run = ModelRun(spark, data_dir)
    p = run.pipeline
    labels = history.history_as_of(history_jobs.label_history_snapshot_job(spark, data_dir), as_of)
    attributes = p.raw.user_attributes.withColumn(history.LABEL, F.lit(0))
    users = staging.stage_users(attributes, p.raw.platform_sources).join(labels, "user_id", "left")
    users = users.where(F.col(history.LABEL).isNull() | F.col(history.LABEL).isin(0, 1))
    users = users.withColumn(retention.LABEL, F.col(history.LABEL) == 1).drop(history.LABEL)
    daily = activity.daily_user_events(p.raw.raw_events, users, p.events, p.start, p.end)
    rows = retention.model_input(features.early_engagement(p.first_week(daily), users, p.events, p.days), run.numeric)
    return run.warehouse.stored(rows, "onboarding", "users_by_history")


def new_user_retention_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention probability of users without a label, from a model of those with one."""
    rows = users_by_history(spark, data_dir)
    labelled = rows.where(F.col(retention.LABEL).isNotNull())
    prep = retention.fit_preprocessing(labelled, ModelRun(spark, data_dir).numeric)
    model = retention.fit_logistic(labelled, prep)
    return model.score(rows.where(F.col(retention.LABEL).isNull())).select("user_id", "probability")
