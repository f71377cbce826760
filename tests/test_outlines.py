import math
from collections import defaultdict
from itertools import pairwise, product
from random import Random
from statistics import median

import pytest

from rentyield.operators import hulls
from rentyield.operators.hulls import compute_convex_hulls, with_containing_hulls
from rentyield.plans.analysis_sql import CLEANED, HAS_VALID_COORDINATES, SCRAPES
from rentyield.plans.outlines import locate_scrapes_in_outlines, zipcode_outlines
from tests.support import (
    assert_same_rows,
    listing,
    query,
    make_scrape,
    shuffle_row_counts,
    write_tables,
)


def _cross_product(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _convex_hull(points):
    """Return the convex hull as a closed ring, or None if it is degenerate.

    Uses gift wrapping: the next vertex is the farthest point with no points to the right of the edge leading to it.
    """
    vertices = [min(points)]
    while len(vertices) == 1 or vertices[-1] != vertices[0]:
        candidates = (
            q
            for q in set(points)
            if all(_cross_product(vertices[-1], q, r) >= 0 for r in points)
        )
        vertices.append(max(candidates, key=lambda q: math.dist(vertices[-1], q)))
    return vertices if len(vertices) > 3 else None


def _polygon_area(ring):
    return sum(_cross_product(ring[0], p, q) for p, q in pairwise(ring)) / 2


def _holders(rings, point):
    containing_keys = (
        key
        for key, ring in rings.items()
        if ring and all(_cross_product(p, q, point) >= 0 for p, q in pairwise(ring))
    )
    return sorted(containing_keys, key=lambda key: (_polygon_area(rings[key]), key))


def _to_microdegrees(row):
    return tuple(
        math.floor(row[column] * 1e6 + 0.5) for column in ("longitude", "latitude")
    )


@pytest.mark.parametrize("cell_size", [1, 4])
def test_convex_hulls_and_point_containment_match_brute_force(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(hulls, "BUFFER_POINTS", 5)
    rng = Random(cell_size)
    grid_points = list(product(range(-6, 7), repeat=2))
    points_by_zip = {
        key: rng.choices(grid_points, k=rng.choice([1, 2, 3, 5, 40]))
        for key in range(40)
    }
    points_by_zip[40] = [(n, 2 * n) for n in range(-3, 4)]
    rows = [(key, *point) for key, points in points_by_zip.items() for point in points]
    hulls_df = compute_convex_hulls(
        spark.createDataFrame(rng.sample(rows, len(rows)), "zip long, x long, y long"),
        "zip",
    )
    rings = {key: _convex_hull(points) for key, points in points_by_zip.items()}
    vertices = {
        key: [{"x": x, "y": y} for x, y in ring[:-1]]
        for key, ring in rings.items()
        if ring
    }
    assert_same_rows(
        hulls_df,
        [
            (key, len(points_by_zip[key]), vertices[key], _polygon_area(rings[key]))
            for key in vertices
        ],
    )
    located_df = with_containing_hulls(
        spark.createDataFrame(grid_points, "x long, y long"), hulls_df, "zip", cell_size
    )
    assert_same_rows(
        located_df.select("x", "y", "holders.zip"),
        [(*point, _holders(rings, point)) for point in grid_points],
    )


def test_skewed_zip_is_preaggregated_before_shuffle(spark):
    points_df = spark.range(0, 1_000_000, numPartitions=4).selectExpr(
        "7 AS zip", "id % 1000 AS x", "id DIV 1000 AS y"
    )
    hulls_df = compute_convex_hulls(points_df, "zip")
    assert [(row.points, row.area) for row in hulls_df.collect()] == [
        (1_000_000, 999**2)
    ]
    assert 0 < max(shuffle_row_counts(hulls_df)) <= 4 * 4


def test_zipcode_outlines_and_scrape_locations_match_brute_force(spark, odd_dir):
    points_by_zip = defaultdict(list)
    rings = {}
    expected_vertices = []
    expected_locations = []
    for row in query(
        odd_dir, f"FROM {CLEANED} WHERE zip IS NOT NULL AND {HAS_VALID_COORDINATES}"
    ):
        points_by_zip[row["zip"]].append(_to_microdegrees(row))
    for key, points in points_by_zip.items():
        centre = list(map(median, zip(*points)))
        inliers = [
            point
            for point in points
            if all(
                abs(coord - centre_coord) <= 50_000
                for coord, centre_coord in zip(point, centre)
            )
        ]
        if inliers and (ring := _convex_hull(inliers)):
            rings[key] = ring
            expected_vertices += [
                (key, i, *vertex, len(inliers), _polygon_area(ring))
                for i, vertex in enumerate(ring[:-1], 1)
            ]
    assert_same_rows(zipcode_outlines(spark, odd_dir), expected_vertices)

    for row in query(
        odd_dir, f"FROM {SCRAPES} WHERE NOT delisted AND {HAS_VALID_COORDINATES}"
    ):
        stated_zip = row["zip"]
        containing_zips = _holders(rings, _to_microdegrees(row))
        if stated_zip in containing_zips or not containing_zips:
            zip_and_status = (
                (stated_zip, "confirmed") if containing_zips else (None, "outside")
            )
        else:
            zip_and_status = (
                containing_zips[0],
                "recovered" if stated_zip is None else "disputed",
            )
        expected_locations.append(
            (
                row["scrape_id"],
                row["listing_id"],
                stated_zip,
                len(containing_zips),
                *zip_and_status,
            )
        )
    assert len({row[-1] for row in expected_locations}) == 4
    assert_same_rows(locate_scrapes_in_outlines(spark, odd_dir), expected_locations)


def test_scrapes_are_marked_outside_when_no_outlines_exist(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[listing(1)],
        listing_scrapes=[make_scrape(5, 1, "2019-01-01")] * 2,
    )
    assert_same_rows(
        locate_scrapes_in_outlines(spark, data_dir), [(5, 1, 10001, 0, None, "outside")]
    )
