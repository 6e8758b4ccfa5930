"""A linear model that a few extreme rows cannot bend."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.operators.stats import LinearModel, fit_ols


def fit_robust(df: DataFrame, features: Sequence[str], target: str, bound: float = 2.0, close: float = 1e-7, most: int = 500) -> LinearModel:
    """The linear model with the least summed Huber cost, over rows complete in all columns.

    A residual ``r`` costs ``r*r/2`` up to ``bound`` and grows in a straight line
    beyond. Each round fits again with the rows beyond weighted by ``bound/|r|``,
    in one aggregation, until no prediction moves by more than about ``close``.
    No rows at all is an error, and so is no convergence in ``most`` rounds.
    """
    model = fit_ols(df, features, target)
    columns = [*features, target]
    complete = df.dropna(subset=columns)
    ranges = complete.agg(*[F.avg(c) for c in columns], *[F.max(F.abs(c)) for c in columns]).first()
    centre, reach = np.array(ranges[: len(columns)]), np.array(ranges[len(columns) :])
    terms = [F.lit(1.0), *[F.col(c) - F.lit(float(m)) for c, m in zip(columns, centre)]]
    places = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    for _ in range(most):
        missed = F.abs(F.col(target) - model.prediction())
        weight = F.when(missed > bound, bound / missed).otherwise(1.0)
        sums = complete.agg(*[F.sum(weight * terms[i] * terms[j]) for i, j in places]).first()
        table = np.zeros((len(terms),) * 2)
        for (i, j), s in zip(places, sums):
            table[i, j] = table[j, i] = s
        start, *slopes = np.linalg.lstsq(table[:-1, :-1], table[:-1, -1], rcond=1e-12)[0].tolist()
        intercept = start + centre[-1] - float(np.dot(slopes, centre[:-1]))
        moved = abs(start + centre[-1] - model.intercept - np.dot(model.coefficients, centre[:-1]))
        moved += np.abs(np.subtract(slopes, model.coefficients)) @ (reach[:-1] + np.abs(centre[:-1]))
        model = LinearModel(tuple(features), target, float(intercept), tuple(slopes), model.rows)
        if moved <= close:
            return model
    raise RuntimeError(f"no convergence in {most} rounds")
