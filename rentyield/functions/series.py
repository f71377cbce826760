"""SQL expressions over a monthly time series stored in an array column.

Series length depends on the date range, not the data volume, so each series fits in one row and needs no shuffle.
"""


def to_points(values: str, predicate: str = "IS NOT NULL") -> str:
    """Convert the values matching ``predicate`` to ``(step, value)`` structs, where ``step`` is the 0-based index."""
    points = f"transform({values}, (value, step) -> named_struct('step', step, 'value', value))"
    return f"filter({points}, point -> point.value {predicate})"


def forward_fill(points: str, start: int | str, end: int | str) -> str:
    """Forward-fill ``points`` over steps ``start`` through ``end``, with nulls before the first point.

    ``points`` must be a column, sorted by step, with no step after ``end``.
    """
    padding = f"array_repeat(double(NULL), coalesce(get({points}, 0).step, {end} + 1) - {start})"
    run_length = f"coalesce(get({points}, at + 1).step, {end} + 1) - greatest(point.step, {start})"
    return f"concat({padding}, flatten(transform({points}, (point, at) -> array_repeat(point.value, {run_length}))))"


def changes(values: str) -> str:
    """Compute the relative change from each element of an array column to the next; null for a null or zero base."""
    return f"transform({values}, (value, at) -> try_divide(get({values}, at + 1), value) - 1)"


def total(values: str) -> str:
    """Sum an array that contains no nulls."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def mean(values: str) -> str:
    """Average an array column that contains no nulls; null if the array is empty."""
    return f"try_divide({total(values)}, size({values}))"


def compounded_value(months: int | str) -> str:
    """Compound ``base_value`` at ``mean_growth`` for ``months``; null if either column is null, even for 0 months."""
    return f"(base_value * pow(1 + mean_growth, {months}))"


def max_drawdown(points: str) -> str:
    """Compute the maximum drawdown of positive ``points`` as a ``(depth, peak, trough)`` struct.

    Ties resolve to the earliest peak and trough. Both are null if the series never declines.
    """
    null_point = "CAST(NULL AS STRUCT<step: INT, value: DOUBLE>)"
    drawdown = "1 - point.value / seen.high.value"
    return f"""aggregate(
        {points},
        named_struct('high', {null_point}, 'worst', named_struct('depth', 0D, 'peak', {null_point}, 'trough', {null_point})),
        (seen, point) -> named_struct(
            'high', if(point.value <= seen.high.value, seen.high, point),
            'worst', if({drawdown} > seen.worst.depth,
                        named_struct('depth', {drawdown}, 'peak', seen.high, 'trough', point),
                        seen.worst)),
        seen -> seen.worst)"""
