"""Regression jobs: reference SQL, split properties, held-out error, descent."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hapflow.operators import regression as M
from hapflow.operators.numbering import quantile_blocks
from hapflow.plans import regression as R
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    (R.people_features_job, R.PEOPLE_FEATURES_SQL),
    (R.people_ramp_labels_job, R.PEOPLE_RAMP_LABELS_SQL),
    (R.people_linear_fit_job, R.PEOPLE_LINEAR_FIT_SQL),
    (R.people_linear_fit_l2_job, R.PEOPLE_LINEAR_FIT_L2_SQL),
    (R.people_predictions_job, R.PEOPLE_PREDICTIONS_SQL),
    (R.people_fit_rmse_job, R.PEOPLE_FIT_RMSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = tables_dir(scale)
    assert assert_same_rows(job(spark, folder), sql, folder, places=8) > 0


def test_small_features_and_labels(spark):
    # Made-up rows: two ratings that score, one that does not.
    people = spark.createDataFrame([(1, "A", 200.0, 20), (2, "B", 100.0, 40), (3, "Z", 50.0, 10)],
                                   "row_id long, rating string, income double, age int")
    pts = {r.row_id: r for r in M.labelled_points(people).collect()}
    assert (pts[1].f_rating, pts[1].f_income, pts[1].f_age) == (0.7, 1.0, 0.5)
    assert (pts[2].f_rating, pts[2].f_income, pts[2].f_age) == (0.5, 0.5, 1.0)
    assert (pts[3].f_rating, pts[3].f_income, pts[3].f_age) == (0.3, 0.25, 0.25)
    assert [pts[i].label for i in (1, 2, 3)] == pytest.approx([0, 1 / 3, 2 / 3])


def test_split_is_repeatable_and_balanced(spark):
    folder = tables_dir("sf0.1")
    a = R.people_train_test_split_job(spark, folder)
    b = M.train_test_split(spark.read.parquet(f"{folder}/people.parquet").select("row_id")
                           .repartition(7), seed=R.DEFAULT_SEED)
    diff = a.join(b.withColumnRenamed("side", "side_b"), "row_id").filter("side <> side_b")
    assert diff.count() == 0
    n = a.count()
    assert n >= 10_000
    share = a.filter("side = 'test'").count() / n
    assert abs(share - 0.2) <= 0.02


def test_regression_rmse_recomputes_from_own_split(spark):
    folder = tables_dir("sf0.01")
    out = R.people_regression_rmse_job(spark, folder).first()
    people = spark.read.parquet(f"{folder}/people.parquet")
    split = M.train_test_split(M.labelled_points(people), seed=R.DEFAULT_SEED).toPandas()
    assert out.n_train + out.n_test == len(split)
    full = split.dropna(subset=M.FEATURE_COLS)
    train = full[full.side == "train"]
    test = full[full.side == "test"]
    w, *_ = np.linalg.lstsq(train[M.FEATURE_COLS].to_numpy(), train.label.to_numpy(), rcond=None)
    err = test[M.FEATURE_COLS].to_numpy() @ w - test.label.to_numpy()
    assert out.rmse == pytest.approx(float(np.sqrt(np.mean(err ** 2))), rel=1e-9)


def test_gradient_descent_matches_per_row_loop(spark):
    folder = tables_dir("sf0.001")
    got = {r.feature: r.weight for r in R.people_linear_fit_sgd_job(spark, folder).collect()}
    pts = M.complete(M.labelled_points(spark.read.parquet(f"{folder}/people.parquet"))).toPandas()
    x = pts[M.FEATURE_COLS].to_numpy()
    y = pts.label.to_numpy()
    w = np.zeros(3)
    for i in range(1, 101):
        grad = sum((xi @ w - yi) * xi for xi, yi in zip(x, y)) / len(y)
        w = w - 1.0 / np.sqrt(i) * grad
    for name, v in zip(M.FEATURES, w):
        assert got[name] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_zero_maxima_and_collinear_features_give_nulls(spark):
    from hapflow.operators import regression as R

    people = spark.createDataFrame([(1, "A", 0.0, 0), (2, "B", 0.0, 0)],
                                   "row_id long, rating string, income double, age int")
    assert all(r.f_income is None and r.f_age is None for r in R.people_features(people).collect())
    same = spark.createDataFrame([(0.5, 0.2, 0.2, 0.1), (0.7, 0.4, 0.4, 0.3), (0.3, 0.9, 0.9, 0.5)],
                                 "f_rating double, f_income double, f_age double, label double")
    assert None in list(R.solve_weights(R.sufficient_statistics(same), 3).first())


def test_ramp_labels_of_scattered_ids_use_a_bounded_number_of_blocks(spark):
    ids = spark.range(5000).select(F.xxhash64("id").alias("row_id"))
    blocks = quantile_blocks(ids, "row_id", 16, "block").groupBy("block").count().collect()
    assert len(blocks) <= 16 and max(b["count"] for b in blocks) < 2 * 5000 / 16
    labels = {r.row_id: r.label for r in M.ramp_labels(ids).collect()}
    assert labels == {row_id: i / 5000 for i, row_id in enumerate(sorted(labels))}
    assert len(labels) == 5000
