"""Segment series into regimes of steady growth using exact optimal partitioning (Jackson et al., 2005).

The optimal segmentation of a series' first j changes is that of a shorter prefix plus one final regime. This
recurrence is vectorized across many series within each partition, so no shuffle is needed.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.months import month_number
from rentyield.functions.series import compounded_value
from rentyield.operators.series import MonthlySeries, as_matrix

# Segmentations whose costs differ by no more than this are tied.
TOLERANCE = 1e-12
# Approximate limit on the number of segment costs a task holds in memory.
MAX_COSTS_IN_MEMORY = 2**21
_REGIME_SCHEMA = "regime_no int, first_step int, last_step int, n_changes long, mean_growth double, is_last boolean"


def detect_growth_regimes(
    series: MonthlySeries, min_changes: int = 12, penalty: float = 2
) -> DataFrame:
    """Segment each series' non-null monthly changes, returning one row per regime with the series' columns first.

    The cost is the sum of squared deviations from the regime means, plus ``penalty`` * ln(n) * the variance of all n
    changes for each regime. A regime has at least ``min_changes`` changes, unless the series is shorter. Ties are
    broken by the longest last regime, then the one before it, and so on. The regime columns are ``regime_no``
    (1-based), ``window_start`` (the month before its first change), ``last_month``, ``n_changes``, ``mean_growth``
    and ``is_last``.
    """
    if min_changes < 1 or not 0 <= penalty < math.inf:
        raise ValueError(
            "a regime has at least one change, and the penalty is finite and not negative"
        )
    passthrough = series.frame.drop("history")
    is_consecutive = (
        np.diff([month_number(month) for month in series.months], append=0) == 1
    )
    chunk_size = max(MAX_COSTS_IN_MEMORY // len(is_consecutive) ** 2, 1)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                row_indices, regime_columns = _segment_series(
                    np.where(is_consecutive, as_matrix(chunk["changes"]), np.nan),
                    min_changes,
                    penalty,
                )
                parent_rows = chunk.drop_columns("changes").take(row_indices)
                yield pa.record_batch(
                    dict(
                        zip(parent_rows.column_names, parent_rows.columns, strict=True)
                    )
                    | regime_columns
                )

    changes = series.with_changes().select(*passthrough.columns, "changes")
    return changes.mapInArrow(
        segment_batches, f"{passthrough.schema.toNullable().toDDL()}, {_REGIME_SCHEMA}"
    ).selectExpr(
        *passthrough.columns,
        "regime_no",
        f"{series.label('first_step')} AS window_start",
        f"{series.label('last_step + 1')} AS last_month",
        "n_changes",
        "mean_growth",
        "is_last",
    )


def project_regimes(
    series: MonthlySeries, as_of: str, min_changes: int = 12, penalty: float = 2
) -> DataFrame:
    """Run ``detect_growth_regimes`` and project ``current_value`` to ``as_of`` for each series' last regime.

    As in every projection, the base is the raw value of the final month, so the result is null if that is missing.
    """
    series_with_base = replace(
        series,
        frame=series.frame.selectExpr("*", "try_element_at(history, -1) AS base_value"),
    )
    value_expr = f"if(is_last, {compounded_value(month_number(as_of) - series.last_month)}, NULL) AS current_value"
    return detect_growth_regimes(series_with_base, min_changes, penalty).selectExpr(
        "* EXCEPT (base_value)", value_expr
    )


def find_change_points(
    values: np.ndarray, counts: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return a mask of regime starts within the first ``counts`` values of each row. Rows must be zero-padded."""
    rows = np.arange(len(values))
    width = values.shape[1]
    sizes = np.maximum(counts, 1)
    in_bounds = np.arange(width) < counts[:, None]
    variances = (
        np.sum(
            (values - (values.sum(axis=1) / sizes)[:, None]) ** 2,
            axis=1,
            where=in_bounds,
        )
        / sizes
    )
    regime_penalties = penalty * np.log(sizes) * variances

    # costs[j, i] is the minimum cost of segmenting the first j values with the last regime starting at i.
    costs = np.full((width + 1, width, len(rows)), np.inf)
    min_costs = np.full((width + 1, len(rows)), np.inf)
    means, sum_squares, min_costs[0] = (
        np.zeros((width, len(rows))),
        np.zeros((width, len(rows))),
        0,
    )
    for end, step_values in enumerate(values.T, start=1):
        # Welford's update stays numerically stable even after a tenfold spike, unlike differences of running sums.
        deviations = step_values - means[:end]
        means[:end] += deviations / np.arange(end, 0, -1)[:, None]
        sum_squares[:end] += deviations * (step_values - means[:end])
        if (num_candidates := end - min_length + 1) > 0:
            costs[end, :num_candidates] = (
                min_costs[:num_candidates]
                + sum_squares[:num_candidates]
                + regime_penalties
            )
            min_costs[end] = costs[end, :num_candidates].min(axis=0)

    is_start = in_bounds & (np.arange(width) == 0)
    ends = counts.copy()
    slack = np.full(len(rows), TOLERANCE)
    while len(rows := rows[ends[rows] >= min_length]):
        excess_costs = costs[ends[rows], :, rows] - min_costs[ends[rows], rows][:, None]
        ends[rows] = np.argmax(excess_costs <= slack[rows, None], axis=1)
        slack[rows] -= excess_costs[np.arange(len(rows)), ends[rows]]
        is_start[rows, ends[rows]] = True
    return is_start


def _segment_series(
    changes: np.ndarray, min_length: int, penalty: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each regime's source row index and statistics.

    A series that is too short or contains an infinite change forms a single regime.
    """
    is_valid = ~np.isnan(changes)
    counts = is_valid.sum(axis=1)
    steps = np.nonzero(is_valid)[1].astype(np.int32)
    in_bounds = np.arange(changes.shape[1]) < counts[:, None]
    packed = np.zeros(changes.shape)
    packed[in_bounds] = changes[is_valid]
    with np.errstate(invalid="ignore", over="ignore"):
        is_start = find_change_points(packed, counts, min_length, penalty)
    start_offsets = np.flatnonzero(is_start[in_bounds])
    row_indices = np.nonzero(is_start)[0]
    lengths = np.diff(start_offsets, append=len(steps))
    return row_indices, {
        "regime_no": is_start.cumsum(axis=1, dtype=np.int32)[is_start],
        "first_step": steps[start_offsets],
        "last_step": steps[start_offsets + lengths - 1],
        "n_changes": lengths,
        "mean_growth": np.add.reduceat(changes[is_valid], start_offsets) / lengths,
        "is_last": np.diff(row_indices, append=-1) != 0,
    }
