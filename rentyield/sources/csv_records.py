"""Read CSV files with per-file headers in a single scan, without per-record Python processing.

Spark's CSV reader applies one column order to all files, silently pads short records, and reads a file with
quoted newlines in a single task. Instead, ``csv_splits`` parses the records and materializes their fields, and SQL
then selects fields by each file's header in parallel across all executors, even for a few large files.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import array_expr, aliased_columns, text
from rentyield.operators.lookup import join_lookup, pin
from rentyield.sources.csv_splits import scan_records
from rentyield.sources.filesystem import open_storage
from rentyield.sources.landing import CsvFiles
from rentyield.sources.workspace import materialize

# Exceeding this many distinct column names indicates that data records were parsed as headers.
MAX_COLUMNS = 10_000
# Corrupt file paths are collected into a scan filter. Exceeding this limit indicates a storage failure.
MAX_CORRUPT_FILES = 10_000


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV files, with the fields of every record in ``lines``.

    ``headers`` has one row per file, with its column names (``header``) and maximum field count (``most_fields``).
    """

    headers: DataFrame
    lines: DataFrame

    def files(self, required_columns: Sequence[str] = ()) -> DataFrame:
        """Return the files with their ``absent`` columns and ``status``: ok, empty, missing_columns or unreadable."""
        status_expr = """CASE WHEN damaged THEN 'unreadable' WHEN header IS NULL THEN 'empty'
                         WHEN size(absent) > 0 THEN 'missing_columns' ELSE 'ok' END"""
        missing_expr = (
            f"sort_array(array_except({_string_array_expr(required_columns)}, header))"
        )
        return self.headers.selectExpr("*", f"{missing_expr} AS absent").selectExpr(
            "*", f"{status_expr} AS status"
        )

    def records(
        self, files: DataFrame, positions_expr: str = "CAST(array() AS ARRAY<INT>)"
    ) -> DataFrame:
        """Return one row per non-empty data record in ``files``, joined with its file's metadata.

        Adds ``record_no`` (1-based), ``surplus`` (field count minus header width, negative for a short record) and
        the ``fields`` at ``positions_expr``, a SQL expression over the file's columns. Missing fields are null.
        """
        layouts = files.selectExpr(
            "* EXCEPT (header)",
            "size(header) AS header_width",
            f"{positions_expr} AS positions",
        )
        return (
            join_lookup(self.lines, layouts, ["uri"], "inner")
            .where("line > 1")
            .selectExpr("*", "line - 1 AS record_no", "width - header_width AS surplus")
            .selectExpr("*", "transform(positions, at -> get(cells, at)) AS fields")
        )


def read_records(files: CsvFiles) -> CsvRecords:
    """Parse all files in one scan. A compressed file that cannot be fully decompressed yields no records."""
    try:
        lines, corrupt_uris = scan_records(files), []
    except Py4JJavaError:
        corrupt_uris = _find_corrupt_files(files)
        if not corrupt_uris:
            raise
        lines = scan_records(files, corrupt_uris)
    header_rows = lines.where("is_header").selectExpr("uri", "cells AS header")
    line_metadata = lines.select("uri", "width").unionByName(
        header_rows, allowMissingColumns=True
    )
    layouts = line_metadata.groupBy("uri").agg(
        *aliased_columns(
            most_fields="max(width)", header="get(collect_list(header), 0)"
        )
    )
    headers = files.listing.join(layouts, "uri", "left")
    return CsvRecords(
        pin(
            materialize(headers.withColumn("damaged", F.col("uri").isin(corrupt_uris)))
        ),
        lines,
    )


def header_positions_expr(names: Sequence[str]) -> str:
    """Build a SQL expression for the header index of each name's first exact match, or -1 if it is missing."""
    return f"transform({_string_array_expr(names)}, name -> int(array_position(header, name)) - 1)"


def field(index: int) -> str:
    """Build a SQL expression for ``fields[index]`` that supports codegen, so it is faster than building the array."""
    return f"get(cells, positions[{index}])"


def column_names(files: DataFrame) -> list[str]:
    """Return the distinct column names across all file headers, ordered by earliest position."""
    positions = files.selectExpr("posexplode(header) AS (position, name)")
    rows = (
        positions.groupBy("name")
        .agg(*aliased_columns(position="min(position)"))
        .take(MAX_COLUMNS + 1)
    )
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the files name more than {MAX_COLUMNS} different columns; do they all have a header?"
        )
    return [row.name for row in sorted(rows, key=lambda row: (row.position, row.name))]


def _find_corrupt_files(files: CsvFiles) -> list[str]:
    compressed = files.listing.where("NOT endswith(uri, '.csv')").select("uri")
    corrupt_files = materialize(
        compressed.mapInArrow(_filter_corrupt_files, "uri string")
    ).take(MAX_CORRUPT_FILES + 1)
    if len(corrupt_files) > MAX_CORRUPT_FILES:
        raise OSError(
            f"more than {MAX_CORRUPT_FILES} files do not unpack, such as {corrupt_files[0].uri}"
        )
    return [file.uri for file in corrupt_files]


def _filter_corrupt_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def is_corrupt(uri: str) -> bool:
        filesystem, path = open_storage(uri)
        with filesystem.open_input_stream(path) as stream:
            try:
                while stream.read(2**20):
                    continue
            except OSError:
                return True
        return False

    for batch in batches:
        yield batch.filter([is_corrupt(uri) for uri in batch["uri"].to_pylist()])


def _string_array_expr(names: Sequence[str]) -> str:
    return f"CAST({array_expr(map(text, names))} AS ARRAY<STRING>)"
