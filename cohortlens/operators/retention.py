"""Retention modeling: which first-week behaviors go with four-week retention.

Rows never leave the executors: the split, the preprocessing statistics and
the fit are distributed jobs; only statistics (medians, means, category
lists, coefficients) reach the driver.

* **Split.** Exact per-class test quotas; within a class the rows with the
  smallest seeded hash are the test rows. The hash range is cut into buckets,
  so ranking runs per (class, bucket) instead of in one task per class.
* **Preprocessing.** NULL becomes the training median (exact; the mean of the
  two middle values for an even count), then ``(x - mean) / population sd``,
  0 for a constant column. The platform is one-hot encoded, one column per
  training value in ascending order, none dropped.
* **Model.** Logistic regression minimizing the summed log loss plus half the
  squared L2 norm of the weights, intercept unpenalized, by Newton steps: a few
  passes over the rows, each of which sums first and second derivatives. The
  second derivatives also give every odds ratio its confidence interval.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

LABEL = "is_retained_4_weeks"
CATEGORICAL = "creation_app_platform"
# Most features for which the square matrix of second derivatives is summed up.
NEWTON_TERMS = 1000
# Standard errors on either side of a coefficient that make a 95 % interval.
INTERVAL = 1.96
SPLIT_BUCKET_HEX = 4  # hash prefix length: 16**4 buckets per class


# ------------------------------------------------------------------ input


def model_input(engagement: DataFrame, numeric: Sequence[str], categorical: str = CATEGORICAL) -> DataFrame:
    """Key, label, numeric features as doubles (booleans as 1/0) and the category."""
    if engagement.isEmpty():
        raise ValueError("model input is empty")
    return engagement.select(
        "user_id",
        F.col(LABEL),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        F.col(categorical),
    )


# ------------------------------------------------------------------ split


def split_quotas(class_sizes: dict[bool, int], test_size: float) -> dict[bool, int]:
    """Test rows per class: ``ceil(t n)`` in all, floors first, remainders by
    largest fractional part, ties to the true class."""
    frac = Fraction(str(test_size))
    if not 0 < frac < 1:
        raise ValueError("test_size must lie in (0, 1)")
    n = sum(class_sizes.values())
    total = math.ceil(frac * n)
    quotas = {c: math.floor(frac * k) for c, k in class_sizes.items()}
    rest = total - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-((frac * class_sizes[c]) % 1), not c))
    for c in order[:rest]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str = LABEL, key: str = "user_id", test_size: float = 0.2, seed: int = 1) -> DataFrame:
    """``key, is_test`` for every row: exact quotas per class, chosen by a seeded hash.

    The same seed and rows give the same split however the data is
    partitioned, because the choice depends only on each row's key.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    rows = df.select(F.col(key), F.col(label).alias("_label"), h.alias("_h")).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, SPLIT_BUCKET_HEX), 16, 10).cast("int")
    )
    counts = rows.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    sizes = {r["_label"]: r["_n"] for r in counts.groupBy("_label").agg(F.sum("_n").alias("_n")).collect()}
    if not sizes:
        raise ValueError("cannot split empty input")
    quotas = split_quotas({bool(k): int(v) for k, v in sizes.items()}, test_size)
    before = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    in_bucket = Window.partitionBy("_label", "_bucket").orderBy("_h", key)
    ranked = rows.join(offsets.select("_label", "_bucket", "_offset"), ["_label", "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(in_bucket)
    )
    quota = F.when(F.col("_label"), F.lit(quotas.get(True, 0))).otherwise(F.lit(quotas.get(False, 0)))
    return ranked.select(F.col(key), (F.col("_rank") <= quota).alias("is_test"))


# --------------------------------------------------------- preprocessing


@dataclass(frozen=True)
class Preprocessing:
    """Statistics learned from the fitting rows."""

    numeric: list[str]
    nulls: dict[str, int]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    categorical: str
    categories: list[str]

    @property
    def kept_numeric(self) -> list[str]:
        """Numeric columns with at least one value; all-NULL columns are dropped."""
        return [c for c in self.numeric if self.medians[c] is not None]

    @property
    def terms(self) -> list[str]:
        return self.kept_numeric + [f"{self.categorical}_{v}" for v in self.categories]

    def features(self) -> F.Column:
        """The feature array; one expression covers all categories, however many."""
        cols = []
        for c in self.kept_numeric:
            filled = F.coalesce(F.col(c), F.lit(self.medians[c]))
            std = self.stds[c]
            if not std:
                cols.append(F.lit(0.0))
            else:
                cols.append((filled - F.lit(self.means[c])) / F.lit(std))
        doubles = T.ArrayType(T.DoubleType())
        numeric = F.array(*cols).cast(doubles)
        if not self.categories:
            return numeric
        value = F.col(self.categorical)
        return F.concat(numeric, F.transform(F.lit(self.categories), lambda v: F.when(v == value, 1.0).otherwise(0.0)))

    def transform(self, df: DataFrame, keep: Sequence[str] = ("user_id",)) -> DataFrame:
        """``keep`` columns, ``label`` (1.0 retained) and the ``features`` array."""
        return df.select(
            *keep,
            F.col(LABEL).cast("double").alias("label"),
            self.features().alias("features"),
        )

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i + 1, c, self.nulls[c], self.medians[c], self.means[c], self.stds[c])
            for i, c in enumerate(self.numeric)
        ]
        schema = "position int, feature string, nulls bigint, median double, mean double, std double"
        return spark.createDataFrame(rows, schema)


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: str = CATEGORICAL) -> Preprocessing:
    """Medians, then means and population deviations after imputing, and the categories.

    Two aggregate passes over the training rows. The exact median keeps a
    count per distinct value, which stays small for count features.
    """
    numeric = list(numeric)
    first = train.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(numeric)],
        *[F.median(c).alias(f"m{i}") for i, c in enumerate(numeric)],
    ).first()
    nulls = {c: int(first[f"n{i}"]) for i, c in enumerate(numeric)}
    medians = {c: (None if first[f"m{i}"] is None else float(first[f"m{i}"])) for i, c in enumerate(numeric)}
    present = [c for c in numeric if medians[c] is not None]
    means: dict[str, float | None] = {c: None for c in numeric}
    stds: dict[str, float | None] = {c: None for c in numeric}
    if present:
        filled = [F.coalesce(F.col(c), F.lit(medians[c])) for c in present]
        second = train.agg(
            *[F.avg(f).alias(f"a{i}") for i, f in enumerate(filled)],
            *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(filled)],
        ).first()
        for i, c in enumerate(present):
            means[c] = float(second[f"a{i}"])
            stds[c] = float(second[f"s{i}"])
    # The model holds one weight per category, so the list is no larger than the model.
    categories = sorted(r[0] for r in train.where(F.col(categorical).isNotNull()).select(categorical).distinct().collect())
    return Preprocessing(numeric, nulls, medians, means, stds, categorical, categories)


# ------------------------------------------------------------------ model


@dataclass
class RetentionModel:
    prep: Preprocessing
    intercept: float
    weights: np.ndarray
    train_rows: int
    # Of every weight; None where the model is too wide for second derivatives.
    standard_errors: np.ndarray | None = None

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``term, coefficient, odds_ratio`` with the intercept first (no ratio)."""
        rows = [("intercept", self.intercept, None)]
        rows += [(t, float(w), math.exp(w)) for t, w in zip(self.prep.terms, self.weights, strict=True)]
        return spark.createDataFrame(rows, "term string, coefficient double, odds_ratio double")

    def score(self, df: DataFrame) -> DataFrame:
        """``user_id, label, probability, predicted`` (probability above 0.5)."""
        products = F.zip_with("features", F.lit(self.weights.tolist()).cast("array<double>"), lambda x, w: x * w)
        z = F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x)
        p = 1 / (1 + F.exp(-z))
        return self.prep.transform(df).select("user_id", "label", p.alias("probability"), (p > 0.5).alias("predicted"))


def loss_derivatives(data: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss at ``beta`` (intercept first), its gradient and its second derivatives.

    One pass over ``data`` (label, features). Each task adds up its rows as
    matrix products, so what is shuffled and collected depends on the number of
    features and tasks alone.
    """
    n = len(beta)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + n + n * n)
        for batch in batches:
            y = batch["label"].to_numpy()
            x = np.column_stack([np.ones(len(y)), batch["features"].flatten().to_numpy().reshape(len(y), n - 1)])
            z = x @ beta
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            total[0] += np.logaddexp(0, z).sum() - y @ z
            total[1 : n + 1] += x.T @ (p - y)
            total[n + 1 :] += ((x.T * (p * (1 - p))) @ x).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["k", "part"])

    sums = np.zeros(1 + n + n * n)
    for row in data.mapInArrow(add_up, "k int, part double").groupBy("k").agg(F.sum("part").alias("total")).collect():
        sums[row["k"]] = row["total"]
    return float(sums[0]), sums[1 : n + 1], sums[n + 1 :].reshape(n, n)


def newton_fit(data: DataFrame, n_weights: int, C: float, max_passes: int, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Optimum (intercept first) and the second derivatives there, by Newton steps.

    A step that raises the loss is halved until it lowers it.
    """
    penalty = np.full(n_weights + 1, 1 / C)
    penalty[0] = 0.0
    beta, step, best = np.zeros(n_weights + 1), np.zeros(n_weights + 1), math.inf
    for _ in range(max_passes):
        loss, gradient, second = loss_derivatives(data, beta + step)
        loss += float(penalty @ (beta + step) ** 2) / 2
        if loss > best + 1e-9 * abs(best):
            step = step / 2
            continue
        beta, best = beta + step, loss
        second = second + np.diag(penalty)
        step = -np.linalg.solve(second, gradient + penalty * beta)
        if np.abs(step).max() <= tol:
            return beta + step, second
    raise RuntimeError(f"the fit did not converge in {max_passes} passes")


def fit_logistic(train: DataFrame, prep: Preprocessing, C: float = 1.0, max_passes: int = 50, tol: float = 1e-8) -> RetentionModel:
    """Fit the L2-regularized logistic regression on the preprocessed training rows.

    Every step passes over the rows once, so the prepared label and features
    are persisted (spilling to disk when memory is short) instead of re-running
    the join and transform each time. A lost executor's blocks are recomputed
    from the stored input. With labels of one kind only, all weights are 0 and
    every score is that label.
    """
    data = prep.transform(train, keep=()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, retained = data.agg(F.count(F.lit(1)), F.sum("label")).first()
        width = len(prep.terms)
        if n == 0:
            raise ValueError("no training rows")
        if retained in (0, n):
            return RetentionModel(prep, math.inf if retained else -math.inf, np.zeros(width), n, np.full(width, math.sqrt(C)))
        if width > NEWTON_TERMS:
            return wide_fit(data, prep, n, C)
        beta, second = newton_fit(data, width, C, max_passes, tol)
    finally:
        data.unpersist()
    return RetentionModel(prep, float(beta[0]), beta[1:], n, np.sqrt(np.diag(np.linalg.inv(second)))[1:])


def wide_fit(data: DataFrame, prep: Preprocessing, n: int, C: float, max_iter: int = 1000) -> RetentionModel:
    """The same optimum from gradients alone, for models whose second derivatives would not fit."""
    lr = LogisticRegression(regParam=1.0 / (C * n), standardization=False, maxIter=max_iter, tol=1e-10)
    model = lr.fit(data.select("label", array_to_vector("features").alias("features")))
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the fit did not converge in {max_iter} iterations")
    return RetentionModel(prep, float(model.intercept), model.coefficients.toArray(), n)


def accuracy(scored: DataFrame) -> float | None:
    """Share of rows whose prediction equals the label."""
    row = scored.agg(F.avg((F.col("predicted").cast("double") == F.col("label")).cast("double")).alias("a")).first()
    return None if row["a"] is None else float(row["a"])


def odds_ratios(model: RetentionModel, spark: SparkSession) -> DataFrame:
    """Every input term's coefficient and odds ratio, strongest first."""
    return (
        model.coefficients(spark)
        .where(F.col("term") != "intercept")
        .select(F.col("term").alias("feature"), "coefficient", "odds_ratio")
        .orderBy(F.desc("odds_ratio"), F.asc("feature"))
    )


def odds_ratio_intervals(model: RetentionModel, spark: SparkSession) -> DataFrame:
    """Odds ratio of every input with its standard error and 95 % confidence interval.

    An interval that holds 1 may be a chance finding.
    """
    if model.standard_errors is None:
        raise ValueError(f"intervals need a model of at most {NEWTON_TERMS} inputs")
    rows = [
        (term, math.exp(w), float(e), math.exp(w - INTERVAL * e), math.exp(w + INTERVAL * e))
        for term, w, e in zip(model.prep.terms, model.weights, model.standard_errors, strict=True)
    ]
    return spark.createDataFrame(rows, "feature string, odds_ratio double, standard_error double, low double, high double")


def impact_filter(odds: DataFrame, threshold: float = 1.2) -> DataFrame:
    """Keep ratios at or above ``threshold`` or at or below its inverse, highest first."""
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    r = F.col("odds_ratio")
    return odds.where((r >= F.lit(threshold)) | (r <= F.lit(1.0 / threshold))).orderBy(
        F.desc("odds_ratio"), F.asc("feature")
    )
