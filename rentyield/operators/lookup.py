"""Skew-aware lookup joins for attaching group statistics to rows.

Boroughs and zip codes are low-cardinality, skewed keys, so shuffling listings by them would leave most
of the work to a handful of tasks. The statistics are broadcast instead, after checking their size.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rentyield.functions.expressions import aliased_columns, quoted
from rentyield.sources.workspace import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Keys with more rows than this are treated as hot and spread across tasks.
MAX_ROWS_PER_KEY = 100_000


def pin(table: DataFrame) -> DataFrame:
    """Eagerly evaluate a table that is expected to be small, so downstream steps see the same rows.

    Within the broadcast limits it is embedded in the plan as a local relation. Otherwise it is written
    to shared storage. Either way the result is complete and survives executor loss. Call ``materialize``
    first on a table that may be large, to avoid computing it twice.
    """
    # Explode each row into slots in proportion to its size, keeping its values only in the last slot.
    # A single limit then bounds both the rows and the bytes collected to the driver.
    slots = f"least(({_row_size_expr(table)}) DIV {MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS}, {MAX_BROADCAST_ROWS + 1})"
    value_exprs = (
        f"if(_slots_left = 0, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in table.columns
    )
    exploded = table.selectExpr(
        "*", f"explode(sequence({slots}, 0)) AS _slots_left"
    ).selectExpr(*value_exprs, "_slots_left")
    head = exploded.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return materialize(table)
    rows = head.filter(pc.equal(head["_slots_left"], 0)).drop_columns("_slots_left")
    return table.sparkSession.createDataFrame(rows, table.schema.toNullable())


def _row_size_expr(table: DataFrame) -> str:
    return " + ".join(
        _value_size_expr(quoted(field.name), field.dataType) for field in table.schema
    )


def _value_size_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match kind:
        case StringType() | BinaryType():
            return f"8L + nvl(octet_length({value}), 0)"
        case StructType():
            return " + ".join(
                [
                    "8L",
                    *(
                        _value_size_expr(
                            f"{value}.{quoted(field.name)}", field.dataType
                        )
                        for field in kind
                    ),
                ]
            )
        case ArrayType():
            return f"nvl(aggregate({value}, 8L, (total, item) -> total + {_value_size_expr('item', kind.elementType)}), 8L)"
        case MapType():
            return f"8L + nvl(octet_length(string({value})), 0)"
    return "8L"


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table was pinned within the broadcast limits, or only selects from one that was."""
    return table._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def _prepare_join_side(table: DataFrame) -> DataFrame:
    """Compute the table once and add a broadcast hint if it is within the limits. Only its size is collected."""
    if is_broadcastable(table):
        return F.broadcast(table)
    materialized = materialize(table)
    row_count, size_bytes = materialized.selectExpr(
        "count(*)", f"nvl(sum({_row_size_expr(materialized)}), 0)"
    ).first()
    return (
        F.broadcast(materialized)
        if row_count <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_BYTES
        else materialized
    )


def join_lookup(
    frame: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``frame`` using null-safe equality on the join keys.

    The table is computed once and broadcast if it is small. Otherwise both sides are shuffled and adaptive
    query execution handles the skew. Without join keys, the table's single row is added as literal columns.
    """
    if not on:
        (row,) = table.take(2)
        return frame.withColumns(
            {
                field.name: F.lit(row[field.name]).cast(field.dataType)
                for field in table.schema
            }
        )
    aliases = {key: f"_attached_{key}" for key in on}
    lookup = _prepare_join_side(table).withColumnsRenamed(aliases)
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return frame.join(lookup, F.expr(join_condition), how).drop(*aliases.values())


def find_hot_keys(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the keys that have more than ``MAX_ROWS_PER_KEY`` rows."""
    key_counts = frame.groupBy(*by).agg(*aliased_columns(_rows="count(*)"))
    return materialize(key_counts.where(f"_rows > {MAX_ROWS_PER_KEY}").drop("_rows"))


def skew_join(frame: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join a skewed ``frame`` to a potentially large table with unique, non-null join keys.

    Hot keys use a lookup join to avoid shuffling their rows; the remaining keys use a regular join.
    Both sides are read more than once.
    """
    hot_keys = find_hot_keys(frame, on)
    if hot_keys.isEmpty():
        return frame.join(table, list(on))
    hot_joined = join_lookup(
        frame, join_lookup(table, hot_keys, on, "left_semi"), on, "inner"
    )
    return (
        join_lookup(frame, hot_keys, on, "left_anti")
        .join(table, list(on))
        .unionByName(hot_joined)
    )
