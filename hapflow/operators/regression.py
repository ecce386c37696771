"""Linear regression of ramp labels on people features.

Least squares needs only the sufficient statistics ``X'X`` and ``X'y``, which
one distributed aggregation computes; the small system is then solved in
column expressions (Cholesky), so the weights stay a lazily evaluated
one-row table.  Gradient descent with the full batch in every step uses the
same statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hapflow.operators.numbering import dense_index

FEATURES = ["rating", "income", "age"]
FEATURE_COLS = ["f_rating", "f_income", "f_age"]

# Score of a credit rating; any other value, padded or lower-case, scores 0.3.
RATING_SCORES = {"A": 0.7, "B": 0.5}
OTHER_RATING_SCORE = 0.3


def people_features(people: DataFrame) -> DataFrame:
    """``row_id, f_rating, f_income, f_age``: rating score and maxima-scaled values.

    The maxima are taken over all rows, ignoring nulls, as scalar subqueries.
    """
    max_income = people.agg(F.max("income")).scalar()
    max_age = people.agg(F.max("age")).scalar()
    rating = F.lit(OTHER_RATING_SCORE)
    for value, score in reversed(list(RATING_SCORES.items())):
        rating = F.when(F.col("rating") == value, F.lit(score)).otherwise(rating)
    return people.select(
        "row_id", F.coalesce(rating, F.lit(OTHER_RATING_SCORE)).alias("f_rating"),
        F.try_divide(F.col("income"), max_income).alias("f_income"),
        F.try_divide(F.col("age").cast("double"), max_age).alias("f_age"))


LABEL_BLOCKS = 1024  # parts of the row ids that are ranked side by side


def ramp_labels(people: DataFrame) -> DataFrame:
    """``row_id, label``: the row at position i of n (by row_id) gets i / n."""
    n = people.agg(F.count(F.lit(1))).scalar()
    indexed = dense_index(people.select("row_id"), ["row_id"], index_col="_i",
                          n_blocks=LABEL_BLOCKS)
    return indexed.select("row_id", (F.col("_i") / n).alias("label"))


def labelled_points(people: DataFrame) -> DataFrame:
    """Features and labels of every people row."""
    return people_features(people).join(ramp_labels(people), "row_id")


def complete(points: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Rows whose features are all non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return points.filter(cond)


def sufficient_statistics(points: DataFrame, cols: Sequence[str] = FEATURE_COLS,
                          label: str = "label") -> DataFrame:
    """One row: ``m``, ``a_i_j`` = sum(x_i x_j) for i <= j, ``b_i`` = sum(x_i y)."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("m")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"a_{i}_{j}"))
        aggs.append(F.sum(F.col(cols[i]) * F.col(label)).alias(f"b_{i}"))
    return points.agg(*aggs)


def _a(i: int, j: int) -> str:
    return f"a_{min(i, j)}_{max(i, j)}"


def solve_weights(stats: DataFrame, k: int, ridge: float = 0.0) -> DataFrame:
    """Weights of least squares (``ridge`` = 0) or of the penalised objective
    ``(1 / 2m) sum (y - w.x)^2 + (ridge / 2) |w|^2``.

    Solves ``(X'X / m + ridge I) w = X'y / m`` by Cholesky.  The steps are
    composed as column expressions and evaluated in one projection of the
    one-row statistics; they are null when features are collinear.  Columns: ``w_0 .. w_{k-1}``.
    """
    m = F.col("m").cast("double")
    a = {(i, j): F.col(_a(i, j)) / m + (F.lit(ridge) if i == j else F.lit(0.0))
         for i in range(k) for j in range(i, k)}
    b = [F.col(f"b_{i}") / m for i in range(k)]
    low: dict[tuple[int, int], Column] = {}
    for j in range(k):
        diag = a[(j, j)]
        for p in range(j):
            diag = diag - low[(j, p)] * low[(j, p)]
        # A diagonal that all but vanishes means collinear features: no weights.
        low[(j, j)] = F.when(diag > a[(j, j)] * 1e-12, F.sqrt(diag))
        for i in range(j + 1, k):
            off = a[(j, i)]
            for p in range(j):
                off = off - low[(i, p)] * low[(j, p)]
            low[(i, j)] = off / low[(j, j)]
    y: list[Column] = []
    for i in range(k):
        v = b[i]
        for p in range(i):
            v = v - low[(i, p)] * y[p]
        y.append(v / low[(i, i)])
    w: dict[int, Column] = {}
    for i in reversed(range(k)):
        v = y[i]
        for p in range(i + 1, k):
            v = v - low[(p, i)] * w[p]
        w[i] = v / low[(i, i)]
    return stats.select(*[w[i].alias(f"w_{i}") for i in range(k)])


def weights_table(weights: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """``feature, weight``: one row per feature."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"w_{i}").alias("weight"))
                      for i, n in enumerate(names)])
    return weights.select(F.explode(pairs).alias("p")).select("p.feature", "p.weight")


def fit_least_squares(points: DataFrame, ridge: float = 0.0,
                      cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """One-row weights ``w_0 ..`` fitted on the complete rows of ``points``."""
    return solve_weights(sufficient_statistics(complete(points, cols), cols), len(cols), ridge)


def predict(points: DataFrame, weights: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """``row_id, prediction, label, error`` for the complete rows.

    The one-row weights enter as a single scalar subquery.
    """
    w = weights.select(F.struct(*[F.col(f"w_{i}") for i in range(len(cols))])).scalar()
    pred = F.lit(0.0)
    for i, c in enumerate(cols):
        pred = pred + w[f"w_{i}"] * F.col(c)
    return complete(points, cols).select(
        "row_id", pred.alias("prediction"), "label",
        (pred - F.col("label")).alias("error"))


def rmse(predictions: DataFrame) -> DataFrame:
    """``n, rmse`` over prediction rows; rmse is null when there are none."""
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def train_test_split(points: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                     seed: int = 42) -> DataFrame:
    """Add ``side`` ('train' or 'test') from a seeded hash of ``row_id``.

    The same seed and rows give the same sides however the input is split.
    """
    u = F.xxhash64(F.col("row_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) \
        / F.lit(float(2 ** 63))
    cut = weights[0] / (weights[0] + weights[1])
    return points.withColumn("side", F.when(u < cut, F.lit("train")).otherwise(F.lit("test")))


def regression_rmse(people: DataFrame, seed: int = 42) -> DataFrame:
    """Features, ramp labels, 80/20 split, least squares on train, test RMSE.

    Columns: ``n_train, n_test, rmse``.
    """
    split = train_test_split(labelled_points(people), seed=seed)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    err = predict(test, fit_least_squares(train)).agg(
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    counts = split.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                       F.count_if(F.col("side") == "test").alias("n_test"))
    return counts.select("n_train", "n_test", err.select("rmse").scalar().alias("rmse"))


def fit_gradient_descent(spark: SparkSession, points: DataFrame, iterations: int = 100,
                         step_size: float = 1.0, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Weights from full-batch gradient descent without intercept.

    Step i (from 1) moves by ``step_size / sqrt(i)`` times the mean gradient
    of the squared loss, from zero weights: the defaults of the classic SGD
    linear regression with the whole batch in each step.  The gradient is
    ``(X'X w - X'y) / m``, so the executors aggregate the statistics once and
    the driver iterates on a k-by-k system.  Columns: ``feature, weight``.
    """
    k = len(cols)
    row = sufficient_statistics(complete(points, cols), cols).first()
    m = row["m"]
    a = np.array([[row[_a(i, j)] or 0.0 for j in range(k)] for i in range(k)], dtype=float)
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(k)], dtype=float)
    w = np.zeros(k)
    if m:
        for i in range(1, iterations + 1):
            w = w - step_size / np.sqrt(i) * (a @ w - b) / m
    names = [c[2:] if c.startswith("f_") else c for c in cols]
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, w)],
                                 "feature string, weight double")
