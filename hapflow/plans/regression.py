"""Regression jobs on the people table: features, ramp labels, split, fits,
predictions and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hapflow.operators import regression as M
from hapflow.sources.tables import read_table

DEFAULT_SEED = 42
# Dormant ridge variant of the fit.
L2_PENALTY = 0.1


def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people").select("row_id", "rating", "income", "age")


def people_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating score and maxima-scaled income and age per row."""
    return M.people_features(_people(spark, tables_dir))


def people_ramp_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label i / n for the row at position i of n in row_id order."""
    return M.ramp_labels(_people(spark, tables_dir))


def people_train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the people rows."""
    return M.train_test_split(_people(spark, tables_dir).select("row_id"),
                              seed=DEFAULT_SEED).select("row_id", "side")


def people_linear_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights without intercept."""
    return M.weights_table(M.fit_least_squares(M.labelled_points(_people(spark, tables_dir))))


def people_linear_fit_l2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge weights without intercept, penalty 0.1."""
    return M.weights_table(M.fit_least_squares(M.labelled_points(_people(spark, tables_dir)),
                                               ridge=L2_PENALTY))


def people_linear_fit_sgd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of 100 steps of full-batch gradient descent."""
    return M.fit_gradient_descent(spark, M.labelled_points(_people(spark, tables_dir)))


def people_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the least-squares fit with labels and errors."""
    points = M.labelled_points(_people(spark, tables_dir))
    return M.predict(points, M.fit_least_squares(points))


def people_fit_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the least-squares fit over the rows it was fitted on."""
    return M.rmse(people_predictions_job(spark, tables_dir))


def people_regression_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sizes and test RMSE of the whole regression program."""
    return M.regression_rmse(_people(spark, tables_dir), seed=DEFAULT_SEED)


# --- reference SQL -----------------------------------------------------------

_POINTS_CTE = """
mx AS (SELECT max(income) AS mi, max(age) AS ma, count(*) AS n FROM people),
feat AS (
  SELECT row_id,
         CASE WHEN rating = 'A' THEN 0.7 WHEN rating = 'B' THEN 0.5 ELSE 0.3 END::DOUBLE AS f_rating,
         income / mi AS f_income, age / ma AS f_age
  FROM people, mx
),
lab AS (SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) / n AS label FROM people, mx),
pts AS (
  SELECT * FROM feat JOIN lab USING (row_id)
  WHERE f_rating IS NOT NULL AND f_income IS NOT NULL AND f_age IS NOT NULL
)"""


def _solve_sql(ridge: float) -> str:
    return f""",
s AS (
  SELECT sum(f_rating * f_rating) / count(*) + {ridge} AS a11, sum(f_rating * f_income) / count(*) AS a12,
         sum(f_rating * f_age) / count(*) AS a13, sum(f_income * f_income) / count(*) + {ridge} AS a22,
         sum(f_income * f_age) / count(*) AS a23, sum(f_age * f_age) / count(*) + {ridge} AS a33,
         sum(f_rating * label) / count(*) AS b1, sum(f_income * label) / count(*) AS b2,
         sum(f_age * label) / count(*) AS b3
  FROM pts
),
det AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
            + a13 * (a12 * a23 - a22 * a13) AS d
  FROM s
),
w AS (
  SELECT (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / d AS w1,
         (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / d AS w2,
         (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / d AS w3
  FROM det
)"""


PEOPLE_FEATURES_SQL = "WITH " + _POINTS_CTE.strip() + "\nSELECT row_id, f_rating, f_income, f_age FROM feat"

PEOPLE_RAMP_LABELS_SQL = "WITH " + _POINTS_CTE.strip() + "\nSELECT row_id, label FROM lab"

PEOPLE_LINEAR_FIT_SQL = "WITH " + _POINTS_CTE.strip() + _solve_sql(0.0) + """
SELECT 'rating' AS feature, w1 AS weight FROM w
UNION ALL SELECT 'income', w2 FROM w
UNION ALL SELECT 'age', w3 FROM w
"""

PEOPLE_LINEAR_FIT_L2_SQL = PEOPLE_LINEAR_FIT_SQL.replace(_solve_sql(0.0), _solve_sql(L2_PENALTY))

PEOPLE_PREDICTIONS_SQL = "WITH " + _POINTS_CTE.strip() + _solve_sql(0.0) + """
SELECT row_id, w1 * f_rating + w2 * f_income + w3 * f_age AS prediction, label,
       w1 * f_rating + w2 * f_income + w3 * f_age - label AS error
FROM pts, w
"""

PEOPLE_FIT_RMSE_SQL = "WITH p AS (" + PEOPLE_PREDICTIONS_SQL + """)
SELECT count(*)::BIGINT AS n, sqrt(avg(error * error)) AS rmse FROM p
"""
