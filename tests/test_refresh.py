"""The model over time: backtest and repeated publication against numpy on the same rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from scorecard.operators.backtest import Moments
from scorecard.plans import refresh, trends
from scorecard.plans.common import cleaned_rows
from scorecard.schema import MODEL_FEATURES, MODEL_TARGET, TOPICS, topic_pattern


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_backtest_equals_a_fit_per_period(spark, odd_dir):
    rows = [r for r in trends.hospital_scores_trend(spark, odd_dir).collect() if all(r[c] is not None for c in (*MODEL_FEATURES, MODEL_TARGET))]

    def columns(some):
        return np.array([[r[c] for c in MODEL_FEATURES] for r in some]), np.array([r[MODEL_TARGET] for r in some])

    expected = {}
    for start, end in {(r.measure_start_date, r.measure_end_date) for r in rows}:
        train = [r for r in rows if r.measure_end_date < start]
        test = [r for r in rows if (r.measure_start_date, r.measure_end_date) == (start, end)]
        if train:
            (x, y), (tx, ty) = columns(train), columns(test)
            b = least_squares(x, y)
            missed = ty - b[0] - tx @ b[1:]
            unique = np.linalg.matrix_rank(np.column_stack([np.ones(len(x)), x])) == 6
            errors = [np.sqrt(np.mean(missed**2)), np.mean(np.abs(missed))] if unique else [None, None]
            expected[start, end] = [len(train), len(test), *errors, np.sqrt(np.mean((ty - y.mean()) ** 2))]
    assert len(expected) > 2
    got = {(r.measure_start_date, r.measure_end_date): list(r)[2:] for r in refresh.performance_backtest(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for period, values in expected.items():
        assert got[period] == [v if v is None else pytest.approx(v, rel=1e-6, abs=1e-9) for v in values]


def test_rows_that_leave_the_model_open_give_none():
    def moments(rows):
        table = np.array(rows)
        return Moments(len(rows), tuple(table.sum(axis=0).tolist()), tuple(map(tuple, (table.T @ table).tolist())))

    assert moments([[100, 200], [200, 300]]).solve() == [1.0, 1.0]
    assert moments([[100, 200], [100, 300]]).solve() is None
    assert (moments([[100, 200]]) + moments([[200, 300]])).solve() == [1.0, 1.0]


def plain_publication(rows) -> dict:
    """Campus to (overall score, difference, label), from the latest row of each result."""
    latest = {}
    for r in rows:
        key = (r.provider_id, r.hospital_name.strip(" \t\n\r\f\v"), r.measure_id, r.measure_start_date, r.measure_end_date)
        if key not in latest or r.received_at > latest[key].received_at:
            latest[key] = r
    values, volumes = {}, {}
    for (provider, name, _, start, end), r in latest.items():
        if (r.linear_mean_value or 0) > 0:
            campus = values.setdefault((provider, name), {})
            for label, column in TOPICS:
                if topic_pattern(label).lower() in (r.question or "").lower():
                    campus.setdefault(column, []).append(round(r.linear_mean_value * 10**6))
            seen = volumes.setdefault((provider, name), {})
            if r.number_of_completed_surveys is not None:
                seen[start, end] = max(seen.get((start, end), 0), r.number_of_completed_surveys)

    def mean(v):  # rounded half up to hundredths
        return (2 * sum(v) + 10**4 * len(v)) // (2 * 10**4 * len(v)) / 100

    columns = [*MODEL_FEATURES, MODEL_TARGET]
    scored = {c: [mean(v[k]) for k in columns] for c, v in values.items() if sum(volumes[c].values()) >= 100 and all(k in v for k in columns)}
    if not scored:
        return {}
    table = np.array(list(scored.values()))
    b = least_squares(table[:, :-1], table[:, -1])
    missed = table[:, -1] - b[0] - table[:, :-1] @ b[1:]
    labels = np.where(missed > 2, "Overperforming", np.where(missed < -2, "Underperforming", "As Expected"))
    return {c: (v[-1], float(d), str(text)) for (c, v), d, text in zip(scored.items(), missed, labels)}


def test_refresh_equals_two_plain_publications(spark, odd_dir, tmp_path):
    rows = cleaned_rows(spark, odd_dir).collect()
    previous = plain_publication([r for r in rows if r.received_at < dt.datetime(2018, 1, 1)])
    current = plain_publication(rows)
    assert previous and current and previous != current
    got = {(r[0], r[1]): (tuple(r[2:5]), tuple(r[5:8])) for r in refresh.scorecard_refresh(spark, odd_dir, str(tmp_path)).collect()}
    assert got.keys() == previous.keys() | current.keys()
    for campus, found in got.items():
        for values, side in zip(found, (previous, current)):
            score, difference, label = side.get(campus, (None, None, None))
            assert values == (score, difference if difference is None else pytest.approx(difference, rel=1e-6, abs=1e-6), label)
    assert spark.read.parquet(f"{tmp_path}/performance").count() == len(current)


def test_a_publication_without_rows_is_empty(spark, odd_dir):
    found = refresh.scorecard_refresh(spark, odd_dir, cutoff="2000-01-01 00:00:00")
    assert found.filter("previous_overall_score is not null").count() == 0 < found.count()
