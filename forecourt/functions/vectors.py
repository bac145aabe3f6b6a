"""Vector arithmetic between an array column and fitted constants.

Expressions are unrolled per element with the constants inlined as literals, so Spark's code
generation applies. Higher-order array functions would fall back to interpreted evaluation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Storage layout of a feature matrix row.

    The first ``dense`` features are stored in the ``features`` array. The next ``rare`` features
    are sparse and binary: the ``hot`` array holds the sorted, zero-based indices of those set to 1.
    They are grouped into one-hot fields starting at ``field_starts``, with at most one 1 per field.
    """

    dense: int
    rare: int = 0
    field_starts: Sequence[int] = field(default_factory=lambda: [0], hash=False)

    @property
    def width(self) -> int:
        return self.dense + self.rare

    @property
    def fields(self) -> list[range]:
        """The index range of each non-empty field."""
        bounds = pairwise([*self.field_starts, self.rare])
        return [range(start, stop) for start, stop in bounds if start < stop]

    def hot(self) -> Column:
        return F.col("hot") if self.rare else F.array().cast("array<int>")


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to keep the expression depth logarithmic."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"


def linear_combination(
    array: str, weights: Iterable[float], intercept: float
) -> Column:
    terms = [
        f"{array}[{i}] * {_double_literal(weight)}"
        for i, weight in enumerate(weights)
        if weight
    ]
    return F.expr(f"{_double_literal(intercept)} + {_balanced_sum(terms)}")


def squared_distance(
    array: str, point: Iterable[float], scales: Iterable[float]
) -> Column:
    terms = [
        f"pow(({array}[{i}] - {_double_literal(center)}) / {_double_literal(scale)}, 2)"
        for i, (center, scale) in enumerate(zip(point, scales, strict=True))
    ]
    return F.expr(_balanced_sum(terms))


def impute_and_scale(
    array: str,
    fill_values: Iterable[float],
    centers: Iterable[float],
    scales: Iterable[float],
) -> Column:
    """Impute null elements, then standardize each element as (value - center) / scale."""
    elements = [
        f"(coalesce({array}[{i}], {_double_literal(fill_value)}) - {_double_literal(center)}) / {_double_literal(scale)}"
        for i, (fill_value, center, scale) in enumerate(
            zip(fill_values, centers, scales, strict=True)
        )
    ]
    return F.expr(f"array({', '.join(elements)})")


def as_vector(column_names: Iterable[str]) -> Column:
    """Assemble numeric columns into an array of doubles, replacing NaN and infinity with null."""
    elements = [
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
        for name in column_names
    ]
    return F.expr(f"array({', '.join(elements)})")
