"""Ordinary least squares per group, from exact sums computed in a single pass."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_least_squares(
    df: DataFrame, key: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Regress a decimal ``target`` on decimal ``predictors``, with an intercept, for each key.

    Spark sums the cross products of the columns exactly, and each group's small system of normal
    equations is solved in rational arithmetic, so singular systems are detected without a
    tolerance. Returns ``row_count`` and ``fit``: the intercept, the coefficients and R², or null
    if there is no unique solution.
    """
    terms = [*predictors, target]
    sum_exprs = ["count(*)", *[f"sum({term})" for term in terms]]
    sum_exprs += [f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)]

    @F.pandas_udf("array<double>")
    def fit(group_products: pd.Series) -> pd.Series:
        return group_products.map(
            lambda products: _solve_normal_equations(products, 1 + len(terms))
        )

    return (
        df.groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({', '.join(sum_exprs)}) AS products"),
        )
        .select(*key, "row_count", fit("products").alias("fit"))
    )


def _solve_normal_equations(
    products: Sequence[Decimal], size: int
) -> list[float | None] | None:
    """Solve the normal equations, given the upper triangle of their matrix with the target last."""
    index_pairs = combinations_with_replacement(range(size), 2)
    upper_triangle = dict(zip(index_pairs, map(Fraction, products), strict=True))
    matrix = [
        [upper_triangle[min(i, j), max(i, j)] for j in range(size)] for i in range(size)
    ]
    total_ss = matrix[-1][-1] - matrix[0][-1] ** 2 / matrix[0][0]
    for pivot_index in range(size - 1):
        pivot = matrix[pivot_index][pivot_index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in matrix[pivot_index]]
        matrix = [
            [a - row[pivot_index] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[pivot_index] = pivot_row
    *coefficients, residual_ss = (row[-1] for row in matrix)
    return [
        *map(float, coefficients),
        float(1 - residual_ss / total_ss) if total_ss else None,
    ]
