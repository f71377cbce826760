"""Exploratory reader for CSV files with an unknown schema: keeps every column and infers its type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns, quoted
from rentyield.functions.parsing import parse_csv_field
from rentyield.sources.csv_records import (
    column_names,
    header_positions_expr,
    read_records,
)
from rentyield.sources.landing import CsvFiles
from rentyield.sources.workspace import materialize

# A column gets the first of these types that all its non-null values parse as, falling back to string.
INFERRED_TYPES = ("bigint", "double", "boolean")


def read_csv(files: CsvFiles) -> DataFrame:
    """Read the CSV files into a DataFrame with the union of their columns.

    Columns are matched by name. Records with too many fields are skipped and short ones are padded.
    Types are inferred from all values rather than a sample; an all-null column defaults to double.
    """
    content = read_records(files)
    names = column_names(content.headers)
    if not names:
        return content.headers.select().limit(0)
    aligned = (
        content.records(content.headers, header_positions_expr(names))
        .where("surplus <= 0")
        .selectExpr("fields AS cells")
    )

    dtypes = _infer_column_types(aligned, len(names))
    cast_exprs = (
        f"{parse_csv_field(f'cells[{i}]', dtypes[i])} AS {quoted(name)}"
        for i, name in enumerate(names)
    )
    return materialize(aligned.selectExpr(*cast_exprs))


def _infer_column_types(aligned: DataFrame, num_columns: int) -> Sequence[str]:
    cells = aligned.selectExpr("posexplode_outer(cells) AS (position, cell)")
    non_null = cells.where(f"{parse_csv_field('cell', 'string')} IS NOT NULL")
    when_clauses = " ".join(
        f"WHEN every({parse_csv_field('cell', dtype)} IS NOT NULL) THEN '{dtype}'"
        for dtype in INFERRED_TYPES
    )
    dtypes = dict(
        non_null.groupBy("position")
        .agg(*aliased_columns(kind=f"CASE {when_clauses} ELSE 'string' END"))
        .collect()
    )
    return [dtypes.get(position, "double") for position in range(num_columns)]
