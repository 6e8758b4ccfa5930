"""Correlation, least squares and residual reports against numpy, on hand-made rows and on the tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

FEATURES = ["a", "b", "c"]


def _frame(spark, rows, cols):
    schema = ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, f"id bigint, {schema}")


def _lstsq(rows):
    x = np.array([[1.0, *r[1:-1]] for r in rows])
    y = np.array([r[-1] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


@pytest.fixture(scope="module")
def odd_performance(spark, odd_dir):
    """The model jobs on the odd tables, with a numpy fit of the same complete rows."""
    from scorecard.plans import model
    from scorecard.schema import MODEL_FEATURES, MODEL_TARGET

    scores = model.drop_incomplete(spark, odd_dir).toPandas().sort_values("hospital_id")
    x = np.column_stack([np.ones(len(scores)), scores[MODEL_FEATURES].to_numpy()])
    coef, *_ = np.linalg.lstsq(x, scores[MODEL_TARGET].to_numpy(), rcond=None)
    scores["expected"] = x @ coef
    scores["diff"] = scores[MODEL_TARGET] - scores["expected"]
    return model, scores, coef


def test_ols_jobs_match_numpy_on_the_tables(spark, odd_dir, odd_performance):
    model, scores, coef = odd_performance
    terms = {r.term: r.coefficient for r in model.ols_fit(spark, odd_dir).collect()}
    assert list(terms) == ["const", "nurse_score", "doctor_score", "staff_score", "clean_score", "quiet_score"]
    assert list(terms.values()) == pytest.approx(list(coef), rel=1e-6, abs=1e-6)
    resid = {r.hospital_id: r for r in model.ols_residuals(spark, odd_dir).collect()}
    assert set(resid) == set(scores["hospital_id"])
    for row in scores.itertuples():
        assert resid[row.hospital_id].expected_overall_score == pytest.approx(row.expected, abs=1e-6)
        assert resid[row.hospital_id].performance_diff == pytest.approx(row.diff, abs=1e-6)


def test_residual_reports_match_a_sort_of_the_numpy_residuals(spark, odd_dir, odd_performance):
    model, scores, _ = odd_performance
    ordered = scores.assign(neg=-scores["diff"]).sort_values(["neg", "hospital_id"])
    top = model.top_residuals(spark, odd_dir).orderBy(F.col("residual").desc(), "hospital_id").collect()
    assert [r.hospital_id for r in top] == list(ordered["hospital_id"][:20])
    extremes_rows = model.performance_extremes(spark, odd_dir).collect()
    bottom = sorted((r for r in extremes_rows if r.rank_group == "bottom"), key=lambda r: r.position)
    lowest = scores.sort_values(["diff", "hospital_id"])
    assert [r.hospital_id for r in bottom] == list(lowest["hospital_id"][:10])
    labels = {r.hospital_id: r.performance_label for r in model.performance_labels(spark, odd_dir).collect()}
    for row in scores.itertuples():
        if abs(abs(row.diff) - 2) > 1e-6:
            want = "Overperforming" if row.diff > 2 else "Underperforming" if row.diff < -2 else "As Expected"
            assert labels[row.hospital_id] == want
