"""Tests for spelling correction. The misspelt names are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from rentyield.operators import spelling
from rentyield.operators.spelling import build_spelling_corrections
from rentyield.plans.places import repair_place_names
from rentyield.sources.store import list_commits, read_published
from tests.support import (
    MONTH_COLUMNS,
    as_table,
    assert_same_rows,
    collect_as_map,
    listing,
    query,
    write_tables,
)


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def _brute_force_corrections(counts, max_edits, min_ratio):
    spellings = defaultdict(Counter)
    for variant, count in counts.items():
        spellings[variant.strip(" ").lower()][variant] = count

    def find_root(name):
        frequent = (
            other
            for other in spellings
            if spellings[other].total() >= min_ratio * spellings[name].total()
        )
        best = min(
            (
                (_edit_distance(name, other), -spellings[other].total(), other)
                for other in frequent
            ),
            default=(99,),
        )
        return find_root(best[2]) if best[0] <= max_edits else name

    for name, variant_counts in spellings.items():
        root = find_root(name)
        canonical = min(
            spellings[root], key=lambda variant: (-spellings[root][variant], variant)
        )
        yield from (
            (variant, count, canonical, _edit_distance(name, root))
            for variant, count in variant_counts.items()
        )


@pytest.mark.parametrize(
    ("keyed", "max_edits", "min_ratio"), [(24, 2, 3), (4, 2, 2), (3, 1, 10)]
)
def test_deletion_key_corrections_match_brute_force(
    spark, monkeypatch, keyed, max_edits, min_ratio
):
    monkeypatch.setattr(spelling, "KEYED_CHARACTERS", keyed)
    rng = Random(keyed)
    rows = [(None, None, 5)]
    expected = []
    for state in ("NY", None):
        words = (
            "".join(rng.choices("aabbAé😀 ", k=rng.randint(0, 8))) for _ in range(150)
        )
        counts = {word: rng.choice([1, 1, 2, 3, 9, 10, 30, 100]) for word in words}
        counts |= {"long" * 50: 100, "x" + "long" * 50: 1, "long" * 49 + "lung": 2}
        rows += [(state, *pair) for pair in counts.items()]
        expected += [
            (state, *row)
            for row in _brute_force_corrections(counts, max_edits, min_ratio)
        ]
    names_df = spark.createDataFrame(
        rows, "state string, name string, n int"
    ).selectExpr("*", "explode(sequence(1, n))")
    assert_same_rows(
        build_spelling_corrections(names_df, "name", ["state"], max_edits, min_ratio),
        expected,
    )


def test_allowlisted_name_is_preserved_and_used_as_correction_target(spark):
    counts_df = spark.sql(
        "VALUES ('Lyme', 100), ('Rye', 10), ('Ryee', 1), ('Lime', 1)"
    ).toDF("name", "n")
    result_df = build_spelling_corrections(
        counts_df.selectExpr("*", "explode(sequence(1, n))"),
        "name",
        genuine=[" RYE", "absent"],
    )
    assert collect_as_map(result_df, "spelling", "repaired") == {
        "Lyme": "Lyme",
        "Lime": "Lyme",
        "Rye": "Rye",
        "Ryee": "Rye",
    }


def test_repair_changes_only_place_names_and_analysis_is_opt_in(spark, tmp_path):
    boroughs = ["Queens"] * 100 + ["Quens", " quens"] * 5 + ["Qens!", "Kings", None]
    listings = [
        listing(listing_id, neighbourhood_group_cleansed=name)
        for listing_id, name in enumerate(boroughs)
    ]
    data_dir = write_tables(tmp_path, listings=listings)
    output_dir = f"{tmp_path}/out"
    cities = ["New Yrok", *["New York"] * 10, "New Yrok", None]
    regions = [
        {"region_id": n, "region_name": 10001 + n, "city": city}
        for n, city in enumerate(cities)
    ]
    home_values = as_table(
        "home_values", [row | dict.fromkeys(MONTH_COLUMNS, 3e5) for row in regions]
    )
    pq.write_table(
        home_values.append_column("state_code", [["NY"] * 11 + [None, "NY"]]),
        tmp_path / "home_values.parquet",
    )

    assert_same_rows(
        repair_place_names(spark, data_dir, output_dir).where("n != 100 AND n != 10"),
        [
            ("borough", None, "Quens", 5, "Queens", 1),
            ("borough", None, " quens", 5, "Queens", 1),
            ("borough", None, "Qens!", 1, "Queens", 3),
            ("borough", None, "Kings", 1, "Kings", 0),
            ("city", "NY", "New Yrok", 1, "New York", 2),
            ("city", None, "New Yrok", 1, "New Yrok", 0),
        ],
    )
    repaired_expr = "if(id < 111, 'Queens', neighbourhood_group_cleansed) AS neighbourhood_group_cleansed"
    published_df = read_published(spark, f"{output_dir}/repaired_listings")
    assert_same_rows(
        published_df,
        query(data_dir, f"SELECT * REPLACE ({repaired_expr}) FROM listings"),
    )
    published_df = read_published(spark, f"{output_dir}/repaired_home_values")
    assert collect_as_map(published_df, "region_id", "city") == dict(
        enumerate(["New York", *cities[1:]])
    )
    assert not list_commits(spark, f"{output_dir}/zipcode_ranking")

    repair_place_names(spark, data_dir, output_dir, analyse=True)
    assert collect_as_map(
        read_published(spark, f"{output_dir}/zipcode_ranking"), "zip", "break_even_year"
    ) == {10001: 20}
