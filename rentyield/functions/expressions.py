"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aliased_columns(**exprs: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]


def column_map(**exprs: str) -> dict[str, Column]:
    """Build a column mapping for ``withColumns``. An expression may reference a new column defined before it."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def once(expr: str) -> Column:
    """Wrap an expression for ``withColumn`` so that downstream filters do not recompute it.

    Predicate pushdown inlines the expression of every column a filter references. With a few long expressions,
    the generated method becomes too large for the JVM to compile. A single-row generator blocks the pushdown.
    """
    return F.expr(f"explode(array({expr}))")


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | str) -> str:
    """Format a number as a double literal, or parenthesize a SQL expression."""
    return f"({value})" if isinstance(value, str) else f"{float(value)!r}D"


def clamp(value: str, lower: float, upper: float) -> str:
    """Clamp a non-null value to ``[lower, upper]``."""
    return f"least(greatest({value}, {number(lower)}), {number(upper)})"


def array_expr(items: Iterable[object]) -> str:
    """Build a SQL array from expressions or integers."""
    return f"array({', '.join(map(str, items))})"


def rows(items: Iterable[Sequence[object]], *names: str) -> str:
    """Build a generator that explodes each input row into one row per item, with the given column names."""
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in zip(names, item, strict=True))
        for item in items
    )
    return f"inline({array_expr(f'named_struct({fields})' for fields in structs)})"


def window_clause(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"
