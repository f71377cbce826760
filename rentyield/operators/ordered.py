"""Skew-aware window operations that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import (
    PRECEDING_ROWS,
    column_map,
    aliased_columns,
    window_clause,
)
from rentyield.operators.lookup import join_lookup, find_hot_keys
from rentyield.sources.workspace import materialize

# The largest window group limit that Spark pushes down before the shuffle.
MAX_GROUP_LIMIT_PUSHDOWN = 1000


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``place``.

    The final task for a group receives at most ``count`` of its rows from each upstream partition. Spark
    pushes down small limits itself; larger ones are first applied explicitly per group and input partition.
    """
    if count > MAX_GROUP_LIMIT_PUSHDOWN:
        with_partition_id = frame.selectExpr("*", "spark_partition_id() AS _task")
        ranked = with_partition_id.selectExpr(
            "*", f"row_number() {window_clause([*by, '_task'], order)} AS place"
        )
        frame = ranked.where(f"place <= {count}").drop("_task", "place")
    return frame.selectExpr(
        "*", f"row_number() {window_clause(by, order)} AS place"
    ).where(f"place <= {count}")


def get_latest_rows(
    frame: DataFrame, by: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by ``version_columns``, treating null as the oldest."""
    return top_n_per_group(
        frame, by, [f"{column} DESC NULLS LAST" for column in version_columns], 1
    ).drop("place")


class RunningAggregate(NamedTuple):
    """The ``sum``, ``max`` or ``last`` non-null value of a SQL expression over the preceding rows of a group.

    With no preceding rows, ``sum`` is 0 and the others are null.
    """

    kind: Literal["sum", "max", "last"]
    of: str

    def within(self, by: Sequence[str], order: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        window = window_clause(by, order, PRECEDING_ROWS)
        return {
            "sum": f"coalesce(sum({self.of}) {window}, 0)",
            "max": f"max({self.of}) {window}",
            "last": f"last({self.of}, true) {window}",
        }[self.kind]

    def total(self, order: Sequence[str]) -> str:
        """Return the SQL for a range partition's partial aggregate, which is carried into later partitions."""
        if self.kind == "last":
            return f"max_by({self.of}, struct({', '.join(order)})) FILTER (WHERE ({self.of}) IS NOT NULL)"
        return f"{self.kind}({self.of})"

    def combined(self, later_expr: str, earlier_expr: str) -> str:
        """Return the SQL that merges the partial aggregates of two ranges of preceding rows."""
        return {
            "sum": f"{later_expr} + {earlier_expr}",
            "max": f"greatest({later_expr}, {earlier_expr})",
            "last": f"coalesce({later_expr}, {earlier_expr})",
        }[self.kind]


def with_running_aggregates(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running totals, running maxima or previous values, in ascending ``order`` within each group.

    Most groups use a regular window. Hot keys are range-partitioned and processed in parallel.
    ``frame`` is read more than once, so it should be materialized, and ``order`` must be unique
    within each group.
    """
    if not by:
        return _apply_sliced_window(frame, by, order, measures)
    hot_keys = find_hot_keys(frame, by)
    window_columns = column_map(
        **{name: measure.within(by, order) for name, measure in measures.items()}
    )
    if hot_keys.isEmpty():
        return frame.withColumns(window_columns)
    hot_result = _apply_sliced_window(
        join_lookup(frame, hot_keys, by, "left_semi"), by, order, measures
    )
    return (
        join_lookup(frame, hot_keys, by, "left_anti")
        .withColumns(window_columns)
        .unionByName(hot_result)
    )


def _apply_sliced_window(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Apply the window within each range partition, then merge in the aggregates of the preceding partitions."""
    # Range boundaries are sampled. Materializing keeps the partition ids stable if a task is retried later.
    repartitioned = frame.repartitionByRange(*map(F.expr, [*by, *order]))
    slices = materialize(
        repartitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    prefix_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    prefix_aggregates = (
        slices.groupBy(*by, "_slice")
        .agg(
            *aliased_columns(
                **{
                    name: measure.total(order)
                    for name, measure in prefix_measures.items()
                }
            )
        )
        .withColumns(
            column_map(
                **{
                    name: RunningAggregate(measure.kind, name).within(by, ["_slice"])
                    for name, measure in prefix_measures.items()
                }
            )
        )
    )
    merged_exprs = {
        name: measure.combined(
            measure.within([*by, "_slice"], order), f"_carried_{name}"
        )
        for name, measure in measures.items()
    }
    return (
        join_lookup(slices, prefix_aggregates, [*by, "_slice"])
        .withColumns(column_map(**merged_exprs))
        .drop("_slice", *prefix_measures)
    )
