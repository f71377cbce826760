from itertools import groupby
from random import Random

import pytest

from rentyield.operators.ordered import (
    RunningAggregate,
    top_n_per_group,
    get_latest_rows,
    with_running_aggregates,
)
from rentyield.sources.workspace import materialize
from tests.support import assert_same_rows

MEASURES = {
    "total": RunningAggregate("sum", "x"),
    "highest": RunningAggregate("max", "x"),
    "previous": RunningAggregate("last", "x"),
}


def _make_events():
    rng = Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["blank"] * 2 + [f"rare {i}" for i in range(3)]
    events = [
        (rng.choice(keys), step, rng.choice([None, None, rng.randint(-9, 9)]))
        for step in range(300)
    ]
    events += [("lone", 300, 1), ("pair", 301, None), ("pair", 302, 2)]
    return [
        (key, step, None if key == "blank" and step > 20 else x)
        for key, step, x in events
    ]


def _expected_rows(events, key_func):
    for _, group in groupby(
        sorted(events, key=lambda event: (key_func(event), event[1])), key_func
    ):
        preceding = []
        for event in group:
            yield (
                *event,
                sum(preceding),
                max(preceding, default=None),
                preceding[-1] if preceding else None,
            )
            preceding += [event[2]] if event[2] is not None else []


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_running_aggregates_per_group(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    df = materialize(
        spark.createDataFrame(_make_events(), "key string, step int, x int")
    )
    assert_same_rows(
        with_running_aggregates(df, ["key"], ["step"], **MEASURES),
        _expected_rows(_make_events(), lambda event: str(event[0])),
    )


def test_running_aggregates_without_partition_keys(spark):
    df = materialize(
        spark.createDataFrame(_make_events(), "key string, step int, x int")
    )
    assert_same_rows(
        with_running_aggregates(df, [], ["step"], **MEASURES),
        _expected_rows(_make_events(), lambda event: 0),
    )


def test_latest_rows_treat_null_as_the_oldest(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 5, 2), (1, 4, 9), (2, None, None)],
        "key int, time int, serial int",
    )
    assert_same_rows(
        get_latest_rows(df.union(df), ["key"], ["time", "serial"]),
        [(1, 5, 2), (2, None, None)],
    )


def test_top_n_is_correct_when_limit_is_too_large_for_pushdown(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], ["id DESC"], 1200)
    assert_same_rows(
        top_df, [(value % 2, value, (9001 - value) // 2) for value in range(6600, 9000)]
    )
