"""Correlation of the hospital topic scores and the performance model.

The per-hospital scores are computed once and stored under the checkpoint
folder, so the model fit (one aggregation), the residual pass and any report
read the stored table instead of re-running the scoring jobs. Rows are only
ever scanned by Spark aggregations; the driver receives a few dozen moments
and solves the small least-squares system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.operators.clean import drop_incomplete as complete_rows
from scorecard.operators.stats import (
    correlation_matrix as square_matrix,
    correlation_pairs,
    correlations_with,
    extremes,
    fit_ols,
    model_terms,
    performance_table,
    with_residuals,
)
from scorecard.plans.common import cleaned_rows, output_dir
from scorecard.plans.reports import HOSPITAL_SCORES_SQL, hospital_scores, scores_by_attributes
from scorecard.schema import MODEL_FEATURES, MODEL_TARGET, SCORE_COLUMNS
from scorecard.session import checkpoint_root
from scorecard.sources.csv import read_csv, write_csv

MODEL_COLUMNS = [*MODEL_FEATURES, MODEL_TARGET]
EXTREME_COUNT = 10
TOP_RESIDUAL_COUNT = 20


def stored_hospital_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital topic scores, computed once and read back from the checkpoint folder."""
    checkpoint_root(spark)
    return hospital_scores(spark, data_dir).checkpoint(eager=True)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital score rows complete in the five model features and the overall score."""
    return complete_rows(hospital_scores(spark, data_dir), MODEL_COLUMNS)


def _complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(stored_hospital_scores(spark, data_dir), MODEL_COLUMNS)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the overall score on five topic scores, with intercept."""
    model = fit_ols(_complete_scores(spark, data_dir), MODEL_FEATURES, MODEL_TARGET)
    return model_terms(spark, model)


def ols_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete hospital row with its expected overall score and residual."""
    rows = _complete_scores(spark, data_dir)
    return with_residuals(rows, fit_ols(rows, MODEL_FEATURES, MODEL_TARGET))


def performance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete hospital's residual and its over/under/as-expected label."""
    table, _ = performance_table(stored_hospital_scores(spark, data_dir), MODEL_FEATURES, MODEL_TARGET)
    return table.select("hospital_id", "performance_diff", "performance_label")


def performance_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled performance table, stored once for the reports built on it."""
    table, _ = performance_table(stored_hospital_scores(spark, data_dir), MODEL_FEATURES, MODEL_TARGET)
    return table.checkpoint(eager=True)


def performance_extremes_from(performance: DataFrame, k: int = EXTREME_COUNT) -> DataFrame:
    """The ``k`` most over- and ``k`` most under-performing hospitals."""
    columns = [
        "hospital_id",
        "hospital_name",
        "state",
        "overall_score",
        "expected_overall_score",
        "performance_diff",
    ]
    return extremes(performance, "performance_diff", k, "hospital_id", columns)


def hospital_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model, residuals and labels per hospital, written as headed CSV with an extremes report.

    Writes ``performance`` (every labelled hospital) and ``extremes`` (the
    ten highest and ten lowest residuals) under the output folder and returns
    the performance table as read back from its CSV files.
    """
    table = performance_from(spark, data_dir)
    target = output_dir(spark, "hospital_performance", out_dir)
    write_csv(table, f"{target}/performance")
    write_csv(performance_extremes_from(table), f"{target}/extremes", single_file=True)
    return read_csv(spark, f"{target}/performance", schema=table.schema, multi_line=True)


def performance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most over- and ten most under-performing hospitals by residual."""
    return performance_extremes_from(performance_from(spark, data_dir))


def top_residuals(spark: SparkSession, data_dir: str, k: int = TOP_RESIDUAL_COUNT) -> DataFrame:
    """The hospitals whose overall score most exceeds the model's expectation."""
    table = performance_from(spark, data_dir)
    best = table.orderBy(F.col("performance_diff").desc_nulls_last(), F.col("hospital_id").asc()).limit(k)
    return best.select(
        "hospital_id",
        "hospital_name",
        F.col("overall_score").alias("actual_score"),
        F.col("expected_overall_score").alias("predicted_score"),
        F.col("performance_diff").alias("residual"),
        "performance_label",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of topic scores, with the pair's row count."""
    return correlation_pairs(scores_by_attributes(cleaned_rows(spark, data_dir)), SCORE_COLUMNS)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic score's correlation with the overall score, strongest first."""
    return correlations_with(scores_by_attributes(cleaned_rows(spark, data_dir)), MODEL_TARGET, SCORE_COLUMNS)


def score_correlations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The square correlation matrix of the topic scores, written as headed CSV.

    The label column ``score`` comes first; the matrix is read back from the
    written file.
    """
    matrix = square_matrix(scores_by_attributes(cleaned_rows(spark, data_dir)), SCORE_COLUMNS)
    path = f"{output_dir(spark, 'score_correlations', out_dir)}/correlations"
    write_csv(matrix, path, single_file=True)
    return read_csv(spark, path, schema=matrix.schema)


# --- SQL statements of the results -----------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)
DROP_INCOMPLETE_SQL = f"SELECT * FROM ({HOSPITAL_SCORES_SQL}) WHERE {_COMPLETE}"


def _pair_sql(a: str, b: str) -> str:
    """SQL: one row of the long correlation table for the pair ``(a, b)``."""
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
      CASE WHEN count(*) FILTER (WHERE {both}) >= 2
            AND var_pop({a}) FILTER (WHERE {both}) > 0
            AND var_pop({b}) FILTER (WHERE {both}) > 0
           THEN greatest(-1.0, least(1.0, corr({b}, {a}) FILTER (WHERE {both}))) END AS r,
      count(*) FILTER (WHERE {both}) AS n
    FROM scores"""


CORRELATION_MATRIX_SQL = f"WITH scores AS ({HOSPITAL_SCORES_SQL})\n" + "\nUNION ALL\n".join(
    _pair_sql(a, b) for a in SCORE_COLUMNS for b in SCORE_COLUMNS
)
TARGET_CORRELATIONS_SQL = f"""SELECT col_a AS score, r,
    row_number() OVER (ORDER BY r DESC NULLS LAST, col_a ASC) AS position
FROM ({CORRELATION_MATRIX_SQL}) WHERE col_b = '{MODEL_TARGET}'"""
SCORE_CORRELATIONS_SQL = (
    "SELECT col_a AS score, "
    + ", ".join(f"max(r) FILTER (WHERE col_b = '{c}') AS {c}" for c in SCORE_COLUMNS)
    + f" FROM ({CORRELATION_MATRIX_SQL}) GROUP BY col_a"
)
