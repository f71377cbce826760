import math
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq

from rentyield.operators.profiling import find_missing_patterns
from rentyield.plans.profiles import columns_missing_together
from tests.support import assert_same_rows, write_tables


def _count_missing_patterns(records):
    return Counter(
        frozenset(
            name for name, value in row.items() if value is None or value != value
        )
        for row in records
    )


def _support(patterns, columns):
    return sum(count for pattern, count in patterns.items() if columns <= pattern)


def _expected_report_rows(patterns, itemsets):
    supports = {
        columns: _support(patterns, columns) for columns in itemsets if len(columns) > 1
    }
    return [
        (
            ",".join(sorted(columns)),
            len(columns),
            support,
            100 * support / patterns.total(),
            patterns[columns],
        )
        for columns, support in supports.items()
        if 20 * support >= patterns.total()
    ]


def test_closed_itemsets_match_brute_force_enumeration(spark, tight_limits):
    rng = Random(8)
    missing_rates = {
        "a": 0.5,
        "B": 0.5,
        "c.d": 0.7,
        "é": 0.3,
        "items": 0.6,
        "core": 0.02,
        "never": 0,
        "always": 1,
    }
    records = [
        {
            name: rng.choice([None, math.nan]) if rng.random() < rate else 0.0
            for name, rate in missing_rates.items()
        }
        for _ in range(200)
    ]
    records = [
        row | {"twin": row["a"], "both": None if row["B"] != 0 != row["é"] else 1.0}
        for row in records
    ]
    patterns = _count_missing_patterns(records)
    names = set(records[0])
    subsets = (
        frozenset(subset)
        for size in range(len(names) + 1)
        for subset in combinations(names, size)
    )
    closed = [
        s
        for s in subsets
        if all(
            _support(patterns, s | {extra}) < _support(patterns, s)
            for extra in names - s
        )
    ]
    df = spark.createDataFrame(
        records, ", ".join(f"`{name}` double" for name in records[0])
    )
    assert_same_rows(
        find_missing_patterns(df, 0.05), _expected_report_rows(patterns, closed)
    )


def test_month_columns_yield_only_closed_itemsets(spark, sample_dir):
    expected = []
    for name in ("listings", "home_values"):
        patterns, closed = (
            _count_missing_patterns(
                pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
            ),
            set(),
        )
        columns = frozenset().union(*patterns)
        frequent_columns = {
            column
            for column in columns
            if 20 * _support(patterns, {column}) >= patterns.total()
        }
        for pattern in {pattern & frequent_columns for pattern in patterns}:
            closed |= {pattern, *(pattern & itemset for itemset in closed)}
        expected += [(name, *row) for row in _expected_report_rows(patterns, closed)]
    assert max(row[2] for row in expected) > 40 and len(expected) < 1000
    assert_same_rows(columns_missing_together(spark, sample_dir), expected)


def test_empty_table_yields_no_itemsets_and_single_row_yields_one(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[],
        home_values=[{"region_id": 1, "region_name": 1, "city": ""}],
    )
    assert_same_rows(
        columns_missing_together(spark, data_dir).drop("column_names"),
        [("home_values", 120, 1, 100, 1)],
    )
