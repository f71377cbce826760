"""Least-squares regression with additive fixed effects for several categorical factors.

The first factor is absorbed: given the other effects, its own are the group means of the residuals.
The others are solved by conjugate gradient, even when the solution is not unique, in roughly as many
iterations as they have levels. Each iteration is a single aggregation, regardless of input size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    array_expr,
    aliased_columns,
    window_clause,
    quoted,
)
from rentyield.operators.lookup import join_lookup, pin

# The fit has converged once every level's mean residual is below this in absolute value.
CONVERGENCE_TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000


def with_additive_fit(
    cells: DataFrame, factors: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``fitted``, the sum of effects that minimises the weighted squared error. ``value`` must be finite.

    List the highest-cardinality factor first, since one coefficient per level of the others is held in
    memory. ``cells`` is scanned more than once, so pass a materialized DataFrame.
    """
    absorbed_factor, *other_factors = map(quoted, factors)
    levels = {
        f"_level_{i}": f"xxhash64({i}, {factor})"
        for i, factor in enumerate(other_factors)
    }
    keyed_df = cells.select(
        "*", *aliased_columns(**levels, _weight=f"double({weight})")
    )

    def demean(expr: str) -> str:
        return f"({expr}) - sum(_weight * ({expr})) {window_clause([absorbed_factor])} / sum(_weight) {window_clause([absorbed_factor])}"

    def sum_by_level(df: DataFrame, expr: str) -> list[np.ndarray]:
        terms = df.selectExpr("*", f"{demean(expr)} AS _term")
        by_level = terms.selectExpr(
            "_weight", "_term", f"explode({array_expr(levels)}) AS level"
        ).groupBy("level")
        sums = (
            by_level.agg(
                *aliased_columns(weight="sum(_weight)", total="sum(_weight * _term)")
            )
            .toArrow()
            .sort_by("level")
        )
        return [column.to_numpy() for column in sums.columns]

    def with_effects(coefficients: np.ndarray) -> DataFrame:
        effects_df = pin(
            cells.sparkSession.createDataFrame(
                pa.table({"level": level_ids, "effect": coefficients})
            )
        )
        df = keyed_df
        for level in levels:
            df = join_lookup(df, effects_df.toDF(level, f"{level}_effect"), [level])
        return df.selectExpr(
            "*", f"{' + '.join(f'{level}_effect' for level in levels)} AS _effects"
        )

    level_ids, weights, residual = sum_by_level(keyed_df, value)
    effects = np.zeros(len(level_ids))
    direction = np.zeros(len(level_ids))
    previous_norm_sq = 1.0
    for _ in range(MAX_ITERATIONS):
        if np.all(np.abs(residual / weights) < CONVERGENCE_TOLERANCE):
            fitted_expr = f"{value} - ({demean(f'{value} - _effects')}) AS fitted"
            return with_effects(effects).selectExpr(
                *map(quoted, cells.columns), fitted_expr
            )
        # Precondition by the level weights so that rare and common levels converge at similar rates.
        norm_sq = residual @ (residual / weights)
        direction = residual / weights + norm_sq / previous_norm_sq * direction
        *_, matvec = sum_by_level(with_effects(direction), "_effects")
        step_size = norm_sq / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        previous_norm_sq = norm_sq
    raise ArithmeticError(f"the effects did not converge in {MAX_ITERATIONS} steps")
