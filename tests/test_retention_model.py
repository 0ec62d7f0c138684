"""Retention model jobs against brute-force versions computed in NumPy.

The engagement rows of the smallest scale are pulled into pandas; the split
rule, the preprocessing and a Newton solve of the same penalized objective
are written out directly and compared with the distributed jobs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.functions.catalog import all_feature_columns
from cohortlens.operators import retention
from cohortlens.operators.retention import CATEGORICAL, LABEL, split_quotas
from cohortlens.plans import jobs, model_jobs
from cohortlens.plans.jobs import EVENT_NAMES

FEATURES = all_feature_columns(EVENT_NAMES)


@pytest.fixture(scope="module")
def engagement(spark, sf0001) -> pd.DataFrame:
    return jobs.early_engagement_job(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def split(spark, sf0001) -> pd.DataFrame:
    return model_jobs.stratified_split_job(spark, sf0001).toPandas()


def _prep(fit: pd.DataFrame, rows: pd.DataFrame):
    """Impute with the fitting median, standardize, one-hot the platform."""
    cols, stats = [], []
    for c in FEATURES:
        v = fit[c].astype("float64")
        med = v.median()
        if math.isnan(med):
            stats.append((c, int(v.isna().sum()), None, None, None))
            continue
        filled = v.fillna(med)
        mean, std = filled.mean(), filled.std(ddof=0)
        stats.append((c, int(v.isna().sum()), med, mean, std))
        x = rows[c].astype("float64").fillna(med)
        cols.append(np.zeros(len(rows)) if std == 0 else ((x - mean) / std).to_numpy())
    cats = sorted(fit[CATEGORICAL].dropna().unique())
    for v in cats:
        cols.append((rows[CATEGORICAL] == v).astype("float64").to_numpy())
    names = [s[0] for s in stats if s[2] is not None] + [f"{CATEGORICAL}_{v}" for v in cats]
    return np.column_stack(cols), names, stats


def _hessian(X: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Second derivatives of the penalized loss at ``beta``."""
    A = np.column_stack([np.ones(len(X)), X])
    p = 1.0 / (1.0 + np.exp(-A @ beta))
    return (A * (p * (1 - p))[:, None]).T @ A + np.diag([0.0] + [1.0] * X.shape[1])


def _newton(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimize sum of log losses + 0.5 |w|^2 with an unpenalized intercept."""
    A = np.column_stack([np.ones(len(X)), X])
    beta = np.zeros(A.shape[1])
    pen = np.ones(A.shape[1])
    pen[0] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-A @ beta))
        grad = A.T @ (p - y) + pen * beta
        hess = (A * (p * (1 - p))[:, None]).T @ A + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_split_quotas_follow_the_rule():
    # 0.2 * 7 = 1.4 and 0.2 * 8 = 1.6: floors 1 + 1, total ceil(3.0) = 3, remainder to the larger fraction.
    assert split_quotas({True: 7, False: 8}, 0.2) == {True: 1, False: 2}
    # Equal fractions: the tie goes to the true class.
    assert split_quotas({True: 3, False: 3}, 0.2) == {True: 1, False: 1}
    assert split_quotas({True: 1, False: 1}, 0.2) == {True: 1, False: 0}
    for t in range(0, 40):
        for f in range(0, 40):
            if t + f == 0:
                continue
            q = split_quotas({True: t, False: f}, 0.2)
            assert sum(q.values()) == math.ceil(0.2 * (t + f) - 1e-12)
            assert q[True] <= t and q[False] <= f


def test_split_has_exact_sizes(engagement, split):
    merged = engagement[["user_id", LABEL]].merge(split, on="user_id", how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert split["user_id"].is_unique
    sizes = engagement[LABEL].value_counts().to_dict()
    quotas = split_quotas({bool(k): int(v) for k, v in sizes.items()}, 0.2)
    got = merged[merged["is_test"]].groupby(LABEL).size().to_dict()
    assert {bool(k): int(v) for k, v in got.items()} == {k: v for k, v in quotas.items() if v}


def test_split_does_not_depend_on_partitioning(spark, sf0001, split):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = model_jobs.stratified_split_job(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a = split.sort_values("user_id").reset_index(drop=True)
    b = again.sort_values("user_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_training_feature_stats_match_pandas(spark, sf0001, engagement, split):
    train = engagement.merge(split, on="user_id")
    train = train[~train["is_test"]]
    _, _, stats = _prep(train, train)
    got = model_jobs.training_feature_stats_job(spark, sf0001).toPandas().sort_values("position")
    assert list(got["feature"]) == FEATURES
    for (c, nulls, med, mean, std), (_, row) in zip(stats, got.iterrows()):
        assert row["nulls"] == nulls
        for want, have in ((med, row["median"]), (mean, row["mean"]), (std, row["std"])):
            if want is None:
                assert have is None or math.isnan(have)
            else:
                assert math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-12)


def test_logistic_fit_matches_newton_solve(spark, sf0001, engagement):
    X, names, _ = _prep(engagement, engagement)
    y = engagement[LABEL].astype("float64").to_numpy()
    beta = _newton(X, y)
    got = model_jobs.logistic_fit_job(spark, sf0001).toPandas()
    assert list(got["term"]) == ["intercept"] + names
    np.testing.assert_allclose(got["coefficient"].to_numpy(), beta, rtol=1e-6, atol=1e-8)
    assert got["odds_ratio"].iloc[0] is None or math.isnan(got["odds_ratio"].iloc[0])
    np.testing.assert_allclose(got["odds_ratio"].iloc[1:].to_numpy(dtype=float), np.exp(beta[1:]), rtol=1e-6)


def test_intervals_match_the_inverse_second_derivatives(spark, sf0001, engagement):
    X, names, _ = _prep(engagement, engagement)
    beta = _newton(X, engagement[LABEL].astype("float64").to_numpy())
    errors = np.sqrt(np.diag(np.linalg.inv(_hessian(X, beta))))[1:]
    got = model_jobs.odds_ratio_intervals_job(spark, sf0001).toPandas()
    assert list(got["feature"]) == names
    np.testing.assert_allclose(got["standard_error"], errors, rtol=1e-6)
    np.testing.assert_allclose(got["low"], np.exp(beta[1:] - 1.96 * errors), rtol=1e-6)
    np.testing.assert_allclose(got["high"], np.exp(beta[1:] + 1.96 * errors), rtol=1e-6)


def _model_rows(spark, rows):
    """Made-up users: label, one number, a platform."""
    return spark.createDataFrame([(str(k), *row) for k, row in enumerate(rows)], f"user_id string, {LABEL} boolean, n double, {CATEGORICAL} string")


def test_wide_models_reach_the_same_optimum(spark, monkeypatch):
    rng = np.random.default_rng(3)
    data = _model_rows(spark, [(bool(rng.random() < (0.8 if k % 3 else 0.2)), float(k % 7), "abc"[k % 3]) for k in range(300)])
    prep = retention.fit_preprocessing(data, ["n"])
    narrow = retention.fit_logistic(data, prep)
    monkeypatch.setattr(retention, "NEWTON_TERMS", 1)
    wide = retention.fit_logistic(data, prep)
    np.testing.assert_allclose(wide.weights, narrow.weights, atol=1e-4)
    with pytest.raises(ValueError, match="at most"):
        retention.odds_ratio_intervals(wide, spark)


def test_labels_of_one_kind_decide_every_score(spark):
    for label in (True, False):
        data = _model_rows(spark, [(label, 1.0, "a"), (label, 2.0, None)])
        model = retention.fit_logistic(data, retention.fit_preprocessing(data, ["n"]))
        assert [r["predicted"] for r in model.score(data).collect()] == [label, label]


def test_accuracy_matches_held_out_brute_force(spark, sf0001, engagement, split):
    rows = engagement.merge(split, on="user_id")
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    Xtr, _, _ = _prep(train, train)
    Xte, _, _ = _prep(train, test)
    beta = _newton(Xtr, train[LABEL].astype("float64").to_numpy())
    p = 1.0 / (1.0 + np.exp(-(beta[0] + Xte @ beta[1:])))
    want = float(np.mean((p > 0.5) == test[LABEL].astype(bool).to_numpy()))
    got = model_jobs.retention_model_accuracy_job(spark, sf0001).first()
    assert got["train_rows"] == len(train) and got["test_rows"] == len(test)
    assert math.isclose(got["accuracy"], want, abs_tol=1.0 / max(len(test), 1) + 1e-12)


def test_scores_cover_every_engaged_user(spark, sf0001, engagement):
    scores = model_jobs.retention_scores_job(spark, sf0001).toPandas()
    assert sorted(scores["user_id"]) == sorted(engagement["user_id"])
    assert scores["probability"].between(0.0, 1.0).all()
    assert ((scores["probability"] > 0.5) == scores["predicted"]).all()


def test_drivers_are_the_strong_odds_ratios(spark, sf0001):
    odds = model_jobs.odds_ratios_job(spark, sf0001).toPandas()
    drivers = model_jobs.retention_drivers_job(spark, sf0001).toPandas()
    strong = odds[(odds["odds_ratio"] >= 1.2) | (odds["odds_ratio"] <= 1 / 1.2)]
    assert list(drivers["feature"]) == list(strong["feature"])
    assert list(odds["odds_ratio"]) == sorted(odds["odds_ratio"], reverse=True)


def test_new_users_are_scored_by_a_model_of_labelled_ones(spark, sf001):
    rows = model_jobs.users_by_history(spark, sf001).toPandas()
    known = rows[rows[LABEL].notna()]
    new = rows[rows[LABEL].isna()]
    X, _, _ = _prep(known, known)
    beta = _newton(X, known[LABEL].astype("float64").to_numpy())
    expected = 1 / (1 + np.exp(-(beta[0] + _prep(known, new)[0] @ beta[1:])))
    found = model_jobs.new_user_retention_scores_job(spark, sf001).toPandas().set_index("user_id")["probability"]
    assert len(new) and len(found) == len(new)
    assert np.allclose(found[new["user_id"]].to_numpy(), expected, atol=1e-5)
