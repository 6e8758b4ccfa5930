"""Percentiles, ranges, the robust model and name matching against plain versions on the same rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from scorecard.operators.names import similar_names
from scorecard.operators.robust import fit_robust
from scorecard.plans import insights, model, profiles, reports
from scorecard.plans.common import survey_rows
from scorecard.plans.ingest import registry_current
from scorecard.schema import MODEL_FEATURES, MODEL_TARGET, SCORE_COLUMNS


def test_percentiles_are_scores_of_about_that_rank(spark, odd_dir):
    groups = defaultdict(list)
    for r in reports.hospital_scores(spark, odd_dir).collect():
        for c in SCORE_COLUMNS:
            if r[c] is not None:
                groups[r.state, c].append(r[c])
                groups[None, c].append(r[c])
    rows = {(r.state, r.topic): r for r in insights.score_percentiles(spark, odd_dir).collect()}
    assert rows.keys() == groups.keys()
    for group, scores in groups.items():
        found = rows[group]
        assert found.hospitals == len(scores)
        for p in insights.PERCENTILES:
            value = np.array(scores), found[f"p{p}"]
            assert value[1] in scores and np.mean(value[0] < value[1]) <= (p + 1) / 100 and np.mean(value[0] <= value[1]) >= (p - 1) / 100


def test_ranges_hold_the_resampled_means(spark, odd_dir):
    scores = {(r.hospital_id, c): r[c] for r in reports.hospital_scores(spark, odd_dir).collect() for c in SCORE_COLUMNS if r[c] is not None}
    rows = insights.hospital_score_ranges(spark, odd_dir).collect()
    assert {(r.hospital_id, r.topic): r.score for r in rows} == scores
    assert all((r.low is None) == (r.high is None) == (r.periods == 1) for r in rows)
    several = [r for r in rows if r.periods > 1]
    assert several and all(r.low <= r.high for r in several)
    assert np.mean([r.low - 0.01 <= r.score <= r.high + 0.01 for r in several]) > 0.99


def test_range_of_known_periods():
    """Over all 27 ways to draw three periods, each end has the chance that it should."""
    from itertools import product

    sums, counts = np.array([10.0, 40.0, 90.0]), np.array([1.0, 2.0, 3.0])
    means = np.array([sums[list(d)].sum() / counts[list(d)].sum() for d in product(range(3), repeat=3)])
    drawn = (insights._draws(3) @ sums) / (insights._draws(3) @ counts)
    low, high = (np.quantile(drawn, q, method="inverted_cdf") for q in (0.025, 0.975))
    assert np.mean(means < low - 1e-6) <= 0.05 and np.mean(means <= low + 1e-6) >= 0.01
    assert np.mean(means > high + 1e-6) <= 0.05 and np.mean(means >= high - 1e-6) >= 0.01


def cost(rows: np.ndarray, b: np.ndarray) -> float:
    r = np.abs(rows[:, -1] - b[0] - rows[:, :-1] @ b[1:])
    return float(np.where(r <= 2, r * r / 2, 2 * r - 2).sum())


def test_robust_model_has_the_least_cost_and_ignores_how_extreme_a_row_is(spark):
    rng = np.random.default_rng(8)
    rows = np.column_stack([x := rng.normal(70, 8, (300, 2)), x @ [0.5, 0.3] + rng.normal(10, 1, 300)])
    rows[:20, -1] += 30
    fits = []
    for far in (0, 1000):
        rows[0, -1] += far
        found = fit_robust(spark.createDataFrame(rows.tolist(), "a double, b double, y double"), ["a", "b"], "y")
        fits.append(np.array([found.intercept, *found.coefficients]))
    assert fits[0] == pytest.approx(fits[1], abs=1e-5)
    least = cost(rows, fits[1])
    for step in rng.normal(size=(200, 3)) * [0.1, 0.002, 0.002]:
        assert cost(rows, fits[1] + step) >= least - 1e-9


def test_robust_labels_stand_next_to_the_ordinary_ones(spark, odd_dir):
    ordinary = {r.hospital_id: r.performance_label for r in model.performance_labels(spark, odd_dir).collect()}
    rows = insights.robust_performance(spark, odd_dir).collect()
    assert {r.hospital_id: r.ordinary_label for r in rows} == ordinary
    assert all(r.performance_diff == pytest.approx(r.overall_score - r.expected_overall_score) for r in rows)
    scores = {r.hospital_id: r for r in reports.hospital_scores(spark, odd_dir).collect()}
    table = np.array([[scores[r.hospital_id][c] for c in (*MODEL_FEATURES, MODEL_TARGET)] for r in rows])
    plain = np.linalg.lstsq(np.column_stack([np.ones(len(table)), table[:, :-1]]), table[:, -1], rcond=None)[0]
    residuals = np.abs([r.performance_diff for r in rows])
    assert np.where(residuals <= 2, residuals**2 / 2, 2 * residuals - 2).sum() <= cost(table, plain) + 1e-9


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_pair_of_names_is_missed(spark):
    rng = random.Random(6)
    names = ["", "a", "ab", "aba", "aaaa", *("".join(rng.choices("abc ", k=rng.randint(1, 12))).strip() for _ in range(150))]
    sides = [sorted(set(names[::2])), sorted(set(names[1::2] + ["", "ab"]))]
    left, right = (spark.createDataFrame([("x", n) for n in side], "state string, name string") for side in sides)
    expected = {(a, b, edits(a, b)) for a in sides[0] for b in sides[1] if 3 * edits(a, b) <= max(len(a), len(b))}
    assert {(r.name, r.other, r.edits) for r in similar_names(left, right, "state").collect()} == expected


def test_unlisted_providers_get_the_closest_listed_one(spark, odd_dir):
    def plain(name):
        return "".join(c.lower() if c.isascii() else c for c in name.strip(" \t\n\r\f\v"))

    unlisted = {r.provider_id for r in profiles.unmatched_keys(spark, odd_dir).collect()}
    asked = {(r.provider_id, r.hospital_name.strip(" \t\n\r\f\v"), r.city, r.state) for r in survey_rows(spark, odd_dir).select("provider_id", "hospital_name", "city", "state").distinct().collect() if r.provider_id in unlisted}
    listed = registry_current(spark, odd_dir).collect()
    expected = set()
    for row in asked:
        found = [(edits(plain(row[1]), plain(p.hospital_name)), p.city != row[2], p.provider_id, p.hospital_name) for p in listed if p.state == row[3]]
        found = [f for f, p in zip(found, [p for p in listed if p.state == row[3]]) if 3 * f[0] <= max(len(plain(row[1])), len(plain(p.hospital_name)))]
        n, elsewhere, provider, name = min(found, default=(None,) * 4)
        expected.add((*row, provider, name, n, None if n is None else not elsewhere))
    assert expected
    assert {tuple(r) for r in insights.unlisted_provider_match(spark, odd_dir).collect()} == expected


def complete_scores(spark, odd_dir):
    rows = [r for r in reports.hospital_scores(spark, odd_dir).collect() if all(r[c] is not None for c in (*MODEL_FEATURES, MODEL_TARGET))]
    return rows, np.array([[r[c] for c in (*MODEL_FEATURES, MODEL_TARGET)] for r in rows])


def test_priorities_follow_the_gain_of_reaching_the_mean(spark, odd_dir):
    rows, table = complete_scores(spark, odd_dir)
    slopes = np.linalg.lstsq(np.column_stack([np.ones(len(table)), table[:, :-1]]), table[:, -1], rcond=None)[0][1:]
    gains = (table[:, :-1].mean(axis=0) - table[:, :-1]) * slopes
    below = table[:, :-1] < table[:, :-1].mean(axis=0) - 1e-9
    expected = {(r.hospital_id, c): g for r, own, b in zip(rows, gains, below) for c, g, there in zip(MODEL_FEATURES, own, b) if there}
    got = {(r.hospital_id, r.topic): r for r in insights.improvement_priorities(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for (hospital, topic), gain in expected.items():
        assert got[hospital, topic].expected_gain == pytest.approx(gain, rel=1e-6, abs=1e-9)
        assert got[hospital, topic].priority == 1 + sum(h == hospital and g.expected_gain > got[hospital, topic].expected_gain for (h, _), g in got.items())


def test_drivers_equal_the_average_over_all_orders(spark, odd_dir):
    from itertools import permutations

    _, table = complete_scores(spark, odd_dir)
    y = table[:, -1] - table[:, -1].mean()

    def strength(some):
        x = np.column_stack([np.ones(len(table)), table[:, list(some)]])
        missed = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
        return 1 - missed @ missed / (y @ y)

    known = {frozenset(o[:k]): strength(o[:k]) for o in permutations(range(5)) for k in range(6)}
    rises = np.zeros(5)
    for order in permutations(range(5)):
        for k, i in enumerate(order):
            rises[i] += (known[frozenset(order[: k + 1])] - known[frozenset(order[:k])]) / 120
    got = {r.topic: r for r in insights.score_drivers(spark, odd_dir).collect()}
    assert [got[c].importance for c in MODEL_FEATURES] == pytest.approx(rises.tolist(), rel=1e-6, abs=1e-9)
    assert [got[c].share for c in MODEL_FEATURES] == pytest.approx((rises / rises.sum()).tolist(), rel=1e-6)
