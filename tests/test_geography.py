"""Tests for nearest neighbours, hotspots and map sampling, using brute-force reference results."""

import math
from collections import Counter, defaultdict
from itertools import count, product
from random import Random
from statistics import mean

import pytest

from rentyield.operators.grid import label_connected_components
from rentyield.operators.nearest import with_nearest
from rentyield.plans import maps, neighbours
from rentyield.plans.analysis_sql import CLEANED, LISTINGS, HAS_VALID_COORDINATES
from rentyield.sources.workspace import materialize
from tests.support import (
    MONTH_COLUMNS,
    assert_same_rows,
    listing,
    query,
    collect_records,
    write_tables,
)

NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def _haversine(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def _connected_components(cells):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            adjacent = {(y + dy, x + dx) for dy, dx in NEIGHBOUR_OFFSETS} & unvisited
            unvisited -= adjacent
            component.extend(adjacent)
        yield component


def _grid_cell(row, cells_per_degree):
    return math.floor(row["latitude"] * cells_per_degree), math.floor(
        row["longitude"] * cells_per_degree
    )


@pytest.mark.parametrize("wanted", [1, 4])
def test_nearest_neighbours_with_skewed_density(spark, tight_limits, wanted):
    rng = Random(5)

    def make_cluster(size, latitude, longitude, stddev):
        return [
            (latitude + rng.gauss(0, stddev), longitude + rng.gauss(0, stddev))
            for _ in range(size)
        ]

    edge_cases = [
        (10.0, 179.999),
        (10.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        (-33.0, 20.0),
    ]
    points = (
        make_cluster(200, 40.7, -73.9, 1e-5)
        + make_cluster(150, 40.7, -73.9, 0.02)
        + make_cluster(30, 40.71, -73.9, 1e-9)
    )
    points += [(40.705, -73.9)] * 100 + edge_cases[1:3]
    rng.shuffle(points)
    origins = (
        make_cluster(60, 40.7, -73.9, 0.002)
        + make_cluster(60, 40.7, -73.9, 0.04)
        + points[:40]
        + edge_cases
    )

    expected = []
    for origin in origins:
        ranked = sorted(
            (round(distance := _haversine(origin, point), 3), site_id, distance)
            for site_id, point in enumerate(points)
        )
        nearest = [entry for entry in ranked[:wanted] if entry[0] <= 1000]
        expected += [
            (*origin, site_id, distance, rank)
            for rank, (_, site_id, distance) in enumerate(nearest, start=1)
        ]
    sites_df = spark.createDataFrame(
        [(site_id, *point) for site_id, point in enumerate(points)],
        ["id", "latitude", "longitude"],
    )
    nearest_df = with_nearest(
        spark.createDataFrame(origins, ["latitude", "longitude"]),
        sites_df,
        wanted,
        1000,
    )
    assert nearest_df.count() == len(origins)
    ranked = nearest_df.selectExpr("*", "posexplode(nearest) AS (at, site)")
    assert_same_rows(
        ranked.selectExpr(
            "latitude", "longitude", "site.id", "site.distance_m", "at + 1"
        ),
        expected,
    )


def test_nearest_neighbours_in_dense_submillimetre_cluster(spark):
    rng = Random(8)
    points = [
        (40.7 + rng.random() * 6e-9, -73.9 + rng.random() * 8e-9) for _ in range(20_000)
    ]
    sites_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)], ["id", "latitude", "longitude"]
    )
    expected = []
    for origin_id in range(0, 20_000, 1000):
        ranked = sorted(
            (round(_haversine(points[origin_id], point), 3), site_id)
            for site_id, point in enumerate(points)
        )
        expected.append((origin_id, [site_id for _, site_id in ranked[:5]]))
    nearest_df = materialize(
        with_nearest(sites_df, sites_df, 5, 1000).selectExpr(
            "id", "nearest.id AS nearest"
        )
    )
    assert_same_rows(nearest_df.where("id % 1000 = 0"), expected)
    assert nearest_df.where("size(nearest) = 5").count() == len(points)


def test_connected_components_merge_across_tiles(spark):
    rng = Random(2)
    zigzag = {(y, x) for y in range(-6, 7, 2) for x in range(-300, 300)}
    zigzag |= {(y, 300 if y % 4 == 1 else -301) for y in range(-5, 6, 2)}
    diagonal = {(1900 + step, 2300 - step) for step in range(600)}
    random_cells = {
        (rng.randrange(240, 275), rng.randrange(16370, 16400)) for _ in range(400)
    }
    cells = sorted(zigzag | diagonal | random_cells)
    labels = dict(zip(cells, rng.sample(range(10**6), len(cells)), strict=True))
    cells_df = materialize(
        spark.createDataFrame(
            [(*cell, label) for cell, label in labels.items()],
            ["cell_y", "cell_x", "label"],
        )
    )
    expected = []
    for component in _connected_components(cells):
        min_label = min(map(labels.get, component))
        expected += [(*cell, min_label) for cell in component]
    assert_same_rows(
        label_connected_components(cells_df).select("cell_y", "cell_x", "label"),
        expected,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_hotspots(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids_by_cell = defaultdict(list)
    for row in query(
        data_dir,
        f"SELECT id, latitude, longitude FROM {LISTINGS} WHERE {HAS_VALID_COORDINATES}",
    ):
        ids_by_cell[_grid_cell(row, 1000)].append(row["id"])
    mean_density = mean(map(len, ids_by_cell.values()))
    expected = []
    for component in _connected_components(
        cell for cell, ids in ids_by_cell.items() if len(ids) > mean_density
    ):
        ids = [listing_id for cell in component for listing_id in ids_by_cell[cell]]
        expected += [
            (listing_id, min(ids), len(component), len(ids)) for listing_id in ids
        ]
    assert_same_rows(neighbours.listing_hotspots(spark, data_dir), expected)


def test_home_values_propagate_to_neighbours_breadth_first(spark, tmp_path):
    rng = Random(4)
    cells = [(rng.randrange(3), rng.randrange(12)) for _ in range(150)] + [(40, 40)]
    listings = [
        listing(
            listing_id,
            zipcode=str(100 + x // 2 * 10 + y + (listing_id % 7 == 0)),
            latitude=40.005 + y / 100,
            longitude=5.005 + x / 100,
        )
        for listing_id, (y, x) in enumerate(cells)
    ]
    listings += [
        listing(900, zipcode="999", latitude=None),
        listing(901, zipcode="none"),
    ]
    seed_values = {100: 1e5, 102: 4e5, 151: 9e5, 777: 1.0}
    series = [
        {
            "region_id": zip_code,
            "region_name": zip_code,
            "city": "New York",
            **dict.fromkeys(MONTH_COLUMNS, value),
        }
        for zip_code, value in seed_values.items()
    ]
    data_dir = write_tables(tmp_path, listings=listings, home_values=series)

    rows = query(
        data_dir,
        f"SELECT zip, latitude, longitude FROM {CLEANED} WHERE zip IS NOT NULL",
    )
    cell_zip_counts = Counter(
        (_grid_cell(row, 100), row["zip"]) for row in rows if row["latitude"]
    )
    zip_by_cell = dict(
        sorted(cell_zip_counts, key=lambda entry: (cell_zip_counts[entry], -entry[1]))
    )
    adjacency = defaultdict(set)
    for (y, x), dominant_zip in zip_by_cell.items():
        adjacency[dominant_zip] |= {
            zip_by_cell.get((y + dy, x + dx)) for dy, dx in NEIGHBOUR_OFFSETS
        }
    resolved = {zip_code: (0, value) for zip_code, value in seed_values.items()}
    for hop in count(1):
        frontier = {
            zip_code: adjacent & set(resolved)
            for zip_code, adjacent in adjacency.items()
            if zip_code not in resolved
        }
        if not any(frontier.values()):
            break
        resolved |= {
            zip_code: (hop, mean(resolved[source][1] for source in adjacent))
            for zip_code, adjacent in frontier.items()
            if adjacent
        }

    assert hop > 2
    expected = [
        (zip_code, *resolved.get(zip_code, (None, None)))
        for zip_code in {row["zip"] for row in rows}
    ]
    assert_same_rows(neighbours.spread_values_to_neighbours(spark, data_dir), expected)


def test_map_sample_covers_all_cells_and_is_unbiased_and_deterministic(spark, tmp_path):
    listings = [
        listing(i, latitude=40.005 + i % 30 / 100 + i * 1e-7) for i in range(3000)
    ]
    listings += [
        listing(-1, latitude=12.345, price="ask"),
        listing(-2, latitude=None),
        listing(-3, latitude=0, longitude=0),
    ]
    sample = collect_records(
        maps.map_sample(spark, write_tables(tmp_path, listings=listings))
    )

    assert len({row["id"] for row in sample}) == len(sample) == 30 * 20 + 1
    assert sum(row["weight"] for row in sample) == 3001
    ranks = [(row["id"] // 30 + 0.5) / 100 for row in sample if row["id"] >= 0]
    assert abs(mean(ranks) - 0.5) < 1.5 / math.sqrt(len(ranks))
    assert_same_rows(
        maps.map_sample(spark, write_tables(tmp_path, listings=listings[::-1])), sample
    )
