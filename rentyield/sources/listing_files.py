"""Permissive reader for listing exports: records with too many fields are skipped and short ones are null-padded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns
from rentyield.functions.parsing import parse_csv_field
from rentyield.schema import FEATURES
from rentyield.sources.csv_records import (
    CsvRecords,
    column_names,
    field,
    header_positions_expr,
)

# Required columns and their declared types. A file missing any of them yields no rows.
COLUMNS = {"id": "bigint", "title": "string", **FEATURES}


def listings(
    exports: CsvRecords, *passthrough_columns: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse the valid records into typed raw listings, with ``passthrough_columns`` first.

    Columns named in ``carried`` are appended as a single ``carried`` string array, with nulls for missing columns.
    """
    raw_exprs = [f"{field(index)} AS {name}" for index, name in enumerate(COLUMNS)]
    typed_exprs = [
        f"{parse_csv_field(name, data_type)} AS {name}"
        for name, data_type in COLUMNS.items()
    ]
    if carried:
        raw_exprs.append(
            f"slice(fields, {len(COLUMNS) + 1}, {len(carried)}) AS carried"
        )
        typed_exprs.append(
            f"transform(carried, cell -> {parse_csv_field('cell', 'string')}) AS carried"
        )
    records = exports.records(
        _get_accepted_files(exports), header_positions_expr([*COLUMNS, *carried])
    )
    return (
        records.where("surplus <= 0")
        .selectExpr(*passthrough_columns, *raw_exprs)
        .selectExpr(*passthrough_columns, *typed_exprs)
    )


def other_columns(exports: CsvRecords) -> list[str]:
    """Return the names of non-required columns found in any accepted file."""
    return [
        name
        for name in column_names(_get_accepted_files(exports))
        if name not in COLUMNS
    ]


def get_rejects(exports: CsvRecords) -> DataFrame:
    """Return rejected files (with ``record_no`` 0) and rejected records, each with a ``reason``."""
    files = exports.files(COLUMNS).where("status != 'ok'")
    records = exports.records(
        _get_accepted_files(exports).where("most_fields > size(header)")
    ).where("surplus > 0")
    return files.selectExpr(
        "path", "file_id", "0L AS record_no", "status AS reason"
    ).union(records.selectExpr("path", "file_id", "record_no", "'too_many_fields'"))


def build_file_audit(exports: CsvRecords) -> DataFrame:
    """Build one audit row per file with its ``file_id``, status, missing columns and record counts by outcome."""
    files = exports.files(COLUMNS)
    count_exprs = {
        "records": "count(*)",
        "too_long": "count_if(surplus > 0)",
        "too_short": "count_if(surplus < 0)",
    }
    file_stats = files.join(
        exports.records(files).groupBy("uri").agg(*aliased_columns(**count_exprs)),
        "uri",
        "left",
    )
    return file_stats.fillna(0, list(count_exprs)).selectExpr(
        "file_id",
        "status",
        "if(status = 'missing_columns', array_join(absent, ','), NULL) AS missing_columns",
        *count_exprs,
        "if(status = 'ok', records - too_long, 0) AS loaded",
    )


def _get_accepted_files(exports: CsvRecords) -> DataFrame:
    return exports.files(COLUMNS).where("status = 'ok'")
