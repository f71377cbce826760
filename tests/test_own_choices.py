"""Test custom analysis steps, and profiling and mapping of caller-specified tables and columns."""

import pytest

from rentyield.plans import maps, profiles
from rentyield.plans.analysis import STAGES, CustomStep, listing_metrics
from rentyield.sources.store import publish
from tests.support import MONTH_COLUMNS, assert_same_rows, listing, write_tables


def test_custom_steps_run_after_their_stages_with_all_columns(spark, tmp_path):
    def append_stage_to_title(df, stage):
        return df.selectExpr("* EXCEPT (title)", f"title || ' {stage}' AS title")

    def scale_column(df, column, by):
        return df.withColumn(column, df[column] * df[by])

    steps = [
        CustomStep(stage, append_stage_to_title, {"stage": stage})
        for stage in reversed(STAGES)
    ]
    steps += [
        CustomStep("cleaning", lambda df: df.where("host_id = 7")),
        CustomStep(
            "floor_area",
            scale_column,
            {"column": "price", "by": "accommodates"},
            reads=["price", "accommodates"],
        ),
        CustomStep("cost", scale_column, {"column": "est_cost", "by": "bathrooms"}),
    ]
    listings = [
        listing(1, title="Flat", host_id=7, accommodates=4, bathrooms=2),
        listing(2, host_id=8, price="$9"),
    ]
    home_values = [
        {
            "region_id": 1,
            "region_name": 10001,
            "city": "New York",
            **dict.fromkeys(MONTH_COLUMNS, 3e5),
        }
    ]
    metrics_df = listing_metrics(
        spark,
        write_tables(tmp_path, listings=listings, home_values=home_values),
        steps=steps,
    )
    assert_same_rows(
        metrics_df.select("id", "title", "break_even_year"),
        [(1, " ".join(["Flat", *STAGES]), 10)],
    )
    with pytest.raises(ValueError, match="a step follows one of"):
        CustomStep("lunch", append_stage_to_title)


def test_any_raw_or_published_table_can_be_profiled_and_mapped(spark, tmp_path):
    rows = [
        (1, 1.0, 2.0, "b", 4),
        (2, 1.0, 2.0, "B", -1),
        (3, 0.0, 0.0, None, 9),
        (4, 5.0, 6.0, None, None),
    ]
    df = spark.createDataFrame(rows, ["id", "latitude", "longitude", "kind", "beds"])
    raw_path = f"{tmp_path}/raw"
    published_path = f"{tmp_path}/stored"
    df.write.parquet(raw_path)
    publish(df, published_path)

    profile_df = profiles.profile_table(spark, published_path, ["kind"])
    assert_same_rows(
        profile_df, [(published_path, "kind", 4, 2, 50, *[None] * 7, 2, "B", 0.25)]
    )
    shares_df = profiles.profile_table(spark, raw_path, ["kind"], shares=True)
    assert_same_rows(
        shares_df.select("category", "share"), [("b", 0.25), ("B", 0.25), (None, 0.5)]
    )
    with pytest.raises(ValueError, match="colour"):
        profiles.profile_table(spark, raw_path, ["colour"])
    with pytest.raises(FileNotFoundError, match="no table"):
        profiles.profile_table(spark, f"{tmp_path}/absent")

    style_columns = ["id", "colour_category", "colour_value", "marker_size"]
    assert_same_rows(
        maps.map_table_points(spark, raw_path).select(*style_columns),
        [(n, None, None, None) for n in (1, 2, 4)],
    )
    styled_df = maps.map_table_points(spark, published_path, "kind", "beds").select(
        *style_columns
    )
    assert_same_rows(
        styled_df, [(1, "b", None, 15), (2, "B", None, None), (4, None, None, None)]
    )
