"""Test profiling of arbitrary tables, including column names with special characters."""

import math

import pytest

from rentyield.operators import profiling
from tests.support import assert_same_rows

NUMBER, TEXT = "it's a `value`", "2012-06.note"


@pytest.fixture
def table(spark):
    rows = [(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, None), (math.nan, None)]
    return spark.createDataFrame(rows, [NUMBER, TEXT])


def test_missing_value_counts_are_ranked_descending(table):
    assert_same_rows(
        profiling.count_missing_values(table), [(TEXT, 2, 40, 1), (NUMBER, 1, 20, 2)]
    )
    assert_same_rows(
        profiling.count_missing_values(table.limit(0)),
        [(TEXT, 0, None, 1), (NUMBER, 0, None, 2)],
    )


def test_quartiles_are_interpolated(table):
    expected = [("t", NUMBER, 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)]
    assert_same_rows(
        profiling.describe({"t": table, "no numbers": table.drop(NUMBER)}), expected
    )
    assert profiling.describe({"no numbers": table.drop(NUMBER)}).isEmpty()
    assert_same_rows(
        profiling.describe({"no rows": table.limit(0)}),
        [("no rows", NUMBER, 0, *[None] * 7)],
    )


def test_boolean_columns_also_count_as_numeric(table):
    mixed_types_df = table.selectExpr("*", "true AS flag", "current_date() AS day")
    assert_same_rows(profiling.count_column_types(mixed_types_df), [(5, 4, 2, 1, 1, 1)])


def test_value_shares_include_nulls_and_rank_ties_equally(table):
    expected = [(TEXT, "a", 2, 0.4, 1), (TEXT, None, 2, 0.4, 1), (TEXT, "b", 1, 0.2, 3)]
    assert_same_rows(profiling.value_shares(table), expected)
    assert profiling.value_shares(table, [NUMBER]).count() == 5


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(1, 101, numPartitions=7).selectExpr(
        "id AS x", "pow(id, 3) AS cube", "0.1D AS constant"
    )
    correlations_df = profiling.correlations(df, ["x", "cube", "constant"]).drop(
        "pearson"
    )
    assert_same_rows(
        correlations_df,
        [
            ("x", "cube", 100, 1),
            ("x", "constant", 100, None),
            ("cube", "constant", 100, None),
        ],
    )
