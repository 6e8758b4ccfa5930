"""Least squares from sums that can be added up: each further group of rows costs one addition.

Scores have two places, so all sums are whole numbers of hundredths. They and the
solution are exact, which also settles whether the rows determine the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.functions.numbers import value_to_units

UNITS = 100


@dataclass(frozen=True)
class Moments:
    """Number of rows, sums of the columns, and sums of the products of each two; the target is the last column."""

    rows: int
    sums: tuple[int, ...]
    products: tuple[tuple[int, ...], ...]

    @classmethod
    def none(cls, columns: int) -> Moments:
        return cls(0, (0,) * columns, ((0,) * columns,) * columns)

    def __add__(self, other: Moments) -> Moments:
        def plus(a: Sequence[int], b: Sequence[int]) -> tuple[int, ...]:
            return tuple(x + y for x, y in zip(a, b))

        return Moments(self.rows + other.rows, plus(self.sums, other.sums), tuple(map(plus, self.products, other.products)))

    def target_mean(self) -> float:
        return self.sums[-1] / self.rows / UNITS

    def solve(self) -> list[float] | None:
        """Intercept and coefficients of the least-squares fit; None if the rows leave them open."""
        table = [[self.rows, *self.sums], *([s, *p] for s, p in zip(self.sums, self.products))]
        left = [[Fraction(x) for x in row] for row in table[:-1]]  # one equation per coefficient, the target last
        for i in range(len(left)):
            pivot = next((r for r in range(i, len(left)) if left[r][i]), None)
            if pivot is None:
                return None
            left[i], left[pivot] = left[pivot], left[i]
            left[i] = [x / left[i][i] for x in left[i]]
            for r in range(len(left)):
                if r != i and left[r][i]:
                    left[r] = [x - left[r][i] * y for x, y in zip(left[r], left[i])]
        intercept, *slopes = (row[-1] for row in left)
        return [float(intercept / UNITS), *map(float, slopes)]


def moments_by(rows: DataFrame, group_cols: Sequence[str], columns: Sequence[str]) -> dict[tuple, Moments]:
    """The moments of ``columns`` per group, from one aggregation. Values have two places and aren't NULL."""
    size = range(len(columns))
    units = rows.select(*group_cols, *[value_to_units(c).cast("decimal(19,0)").alias(f"_u{i}") for i, c in enumerate(columns)])
    pairs = [(i, j) for i in size for j in size if i <= j]
    found = units.groupBy(*group_cols).agg(
        F.count(F.lit(1)),
        *[F.sum(f"_u{i}") for i in size],
        *[F.sum(F.col(f"_u{i}") * F.col(f"_u{j}")) for i, j in pairs],
    )
    out = {}
    for row in found.collect():
        group, (n, *numbers) = tuple(row[: len(group_cols)]), [x or 0 for x in row[len(group_cols) :]]
        product = dict(zip(pairs, map(int, numbers[len(columns) :])))
        table = tuple(tuple(product[min(i, j), max(i, j)] for j in size) for i in size)
        out[group] = Moments(n, tuple(map(int, numbers[: len(columns)])), table)
    return out
