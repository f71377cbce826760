"""Strict reader for wide-format home-value releases: a file is rejected if any record has too many fields."""

from pyspark.sql import DataFrame

from rentyield.functions.parsing import parse_csv_field
from rentyield.sources.csv_records import CsvRecords, header_positions_expr

KEY_COLUMNS = ("RegionName", "City")
MONTH_COLUMN = "[0-9]{4}-[0-9]{2}"


def validate_files(releases: CsvRecords) -> DataFrame:
    """Return the files with their ``month_positions`` and rejection ``reason`` (null if accepted)."""
    positions_expr = rf"array_compact(transform(header, (name, at) -> if(name RLIKE r'^{MONTH_COLUMN}\z', at, NULL)))"
    files = releases.files(KEY_COLUMNS).selectExpr(
        "*", f"{positions_expr} AS month_positions"
    )
    reason_expr = """CASE WHEN status != 'ok' THEN status WHEN size(month_positions) = 0 THEN 'no_month_columns'
                     WHEN most_fields > size(header) THEN 'too_many_fields' END"""
    return files.selectExpr("*", f"{reason_expr} AS reason")


def unpivot_monthly_values(
    releases: CsvRecords, validated_files: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Unpivot the accepted files to one row per record and month, with ``passthrough_columns`` first."""
    accepted = validated_files.where("reason IS NULL").selectExpr(
        "*", "transform(month_positions, at -> header[at]) AS months"
    )
    return (
        releases.records(
            accepted, f"concat({header_positions_expr(KEY_COLUMNS)}, month_positions)"
        )
        .selectExpr(
            *passthrough_columns,
            f"{parse_csv_field('fields[0]', 'bigint')} AS region_name",
            f"{parse_csv_field('fields[1]', 'string')} AS city",
            f"arrays_zip(months, slice(fields, {len(KEY_COLUMNS) + 1}, size(fields))) AS cells",
        )
        .selectExpr("* EXCEPT (cells)", "inline_outer(cells) AS (value_month, cell)")
        .selectExpr(
            "* EXCEPT (cell)", f"{parse_csv_field('cell', 'double')} AS home_value"
        )
    )
