"""Exact geospatial k-nearest-neighbour search whose cost does not grow with point density.

A fixed grid would compare all pairs of points in a dense area. This adaptive grid recursively splits
dense cubes until each holds a bounded number of sites. Each origin first searches its own cube, which
resolves most origins and bounds the search radius (``reach``) of the rest. Those then search only the
cubes within that radius. A *visit* is one (origin, cube) pair to search.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    column_map,
    aliased_columns,
    number,
    window_clause,
)
from rentyield.functions.geo import EARTH_RADIUS_M, CARTESIAN_COORDS
from rentyield.operators.lookup import join_lookup, skew_join, pin
from rentyield.operators.ordered import top_n_per_group
from rentyield.sources.workspace import materialize

POINT = ["latitude", "longitude"]
MAX_SITES_PER_CUBE = 2048
MAX_VISITS_PER_GROUP = 20_000
CUTS_PER_AXIS = 4
# Cube sides range from kilometres at level 0 to about a millimetre at this level.
MAX_LEVEL = 11

# Distances are compared in whole millimetres, so a site just outside the search radius may still tie.
_SLACK_M = 0.002
_POINTS_PER_STEP = 256
_PLACE_BITS = 28
_NOTHING = np.iinfo(np.int64).max
_AXES = tuple(CARTESIAN_COORDS)
_CUBE = ["level", *(f"cube_{axis}" for axis in _AXES)]
_VISIT = [*POINT, *_AXES, *_CUBE, "reach"]


def _euclidean_norm_expr(component: str) -> str:
    return f"sqrt({' + '.join(f'pow({component.format(axis=axis)}, 2)' for axis in _AXES)})"


# Minimum and maximum distance from an origin to the bounding box of a cube's sites.
_CLOSEST = _euclidean_norm_expr("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
_FARTHEST = _euclidean_norm_expr("greatest({axis} - min_{axis}, max_{axis} - {axis})")


def with_nearest(
    origins: DataFrame, sites: DataFrame, count: int, radius_m: float
) -> DataFrame:
    """Add a ``nearest`` array to each origin: up to ``count`` sites within the radius, nearest first.

    Both inputs must have valid ``latitude`` and ``longitude``, and sites a unique ``id``. Each element
    holds the great-circle ``distance_m`` and the site's other columns. Distances are compared in
    millimetres, and ties go to the smaller id. ``origins`` is read more than once.
    """
    details = [
        "id",
        *(column for column in sites.columns if column not in ("id", *POINT)),
    ]
    # Deduplicate origins by location. Among co-located sites, only the smallest ids can be selected.
    points = (
        origins.select(*POINT)
        .distinct()
        .select(
            "*", *aliased_columns(**CARTESIAN_COORDS, reach=number(radius_m + _SLACK_M))
        )
    )
    sites = materialize(
        top_n_per_group(sites, POINT, ["id"], count).select(
            *details, *aliased_columns(**CARTESIAN_COORDS)
        )
    )
    index = _CubeIndex(sites, count, radius_m)

    local_matches = materialize(index.measure(materialize(index.locate(points))))
    nearby_matches = index.measure(index.others_within_reach(local_matches))
    top_k_expr = f"slice(sort_array(flatten(collect_list(found))), 1, {count:d})"
    neighbours = materialize(
        local_matches.union(nearby_matches)
        .groupBy(*POINT)
        .agg(*aliased_columns(nearest=top_k_expr))
    )
    return skew_join(origins, neighbours, POINT)


class _CubeIndex:
    """Hierarchical spatial index of sites. ``levels`` holds each level's cubes with site counts and bounding boxes."""

    def __init__(self, sites: DataFrame, count: int, radius_m: float) -> None:
        self.sites = sites
        self.count = count
        self.radius_m = radius_m
        self.side = f"({number(4 * radius_m)} / pow({CUTS_PER_AXIS}, level))"
        self.levels: list[DataFrame] = []
        self.cut: list[DataFrame] = []
        bbox_exprs = {
            f"{agg}_{axis}": f"{agg}({axis})"
            for axis in _AXES
            for agg in ("min", "max")
        }
        split_condition = f"count(*) > {MAX_SITES_PER_CUBE} AND level < {MAX_LEVEL}"
        while True:
            level_sites = self.locate(sites).where(f"level = {len(self.levels)}")
            cubes = level_sites.groupBy(*_CUBE).agg(
                *aliased_columns(sites="count(*)", is_cut=split_condition, **bbox_exprs)
            )
            self.levels.append(pin(materialize(cubes)))
            split_cubes = self.levels[-1].where("is_cut").select(*_CUBE, "is_cut")
            if split_cubes.isEmpty():
                break
            self.cut.append(pin(split_cubes))

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the level and coordinates of the leaf cube that contains each point."""
        cube_columns = column_map(
            **{f"cube_{axis}": f"floor({axis} / {self.side})" for axis in _AXES}
        )
        located = points.selectExpr("*", "0 AS level").withColumns(cube_columns)
        for split_cubes in self.cut:
            refined = join_lookup(located, split_cubes, _CUBE).withColumns(
                column_map(level="if(is_cut, level + 1, level)")
            )
            located = refined.drop("is_cut").withColumns(cube_columns)
        return located

    def others_within_reach(self, local_matches: DataFrame) -> DataFrame:
        """Traverse the index top-down to find the other leaf cubes that each origin must search.

        A cube with at least ``count`` sites caps the search radius at the farthest corner of its bounding
        box, which prunes the far side of a dense area before descending into it.
        """
        cube_ranges = {
            axis: [f"floor(({axis} {sign} reach) / {self.side})" for sign in "-+"]
            for axis in _AXES
        }
        unresolved = local_matches.where(
            " OR ".join(f"{first} != {last}" for first, last in cube_ranges.values())
        )
        frontier = unresolved.selectExpr(
            *POINT, *_AXES, "reach", f"struct({', '.join(_CUBE)}) AS home", "0 AS level"
        )
        radius_bound = f"min(if(sites >= {self.count}, {_FARTHEST}, NULL)) {window_clause(POINT)} + {number(_SLACK_M)}"
        visits = []
        for cubes in self.levels:
            for axis, (first, last) in cube_ranges.items():
                if visits:
                    first = f"greatest({first}, cube_{axis} * {CUTS_PER_AXIS})"
                    last = f"least({last}, (cube_{axis} + 1) * {CUTS_PER_AXIS} - 1)"
                frontier = frontier.withColumns(
                    column_map(
                        **{f"cube_{axis}": f"explode(sequence({first}, {last}))"}
                    )
                )
            bounded = join_lookup(frontier, cubes, _CUBE, "inner").withColumns(
                column_map(reach=f"least(reach, {radius_bound})")
            )
            in_range = materialize(
                bounded.where(f"{_CLOSEST} <= reach").select(*_VISIT, "home", "is_cut")
            )
            visits.append(
                in_range.where(f"NOT is_cut AND struct({', '.join(_CUBE)}) != home")
            )
            frontier = (
                in_range.where("is_cut")
                .drop("is_cut")
                .withColumns(column_map(level="level + 1"))
            )
        return reduce(DataFrame.union, visits)

    def measure(self, visits: DataFrame) -> DataFrame:
        """Add the nearest sites in each visited cube as ``found``, and tighten ``reach`` if there are ``count`` of them.

        Visits to a hot cube are salted into several groups, and its sites are replicated to each group.
        ``visits`` is read twice.
        """
        visits = visits.select(*_VISIT)
        salt_count_agg = aliased_columns(
            copies=f"ceil(count(*) / {MAX_VISITS_PER_GROUP})"
        )
        salt_counts = pin(materialize(visits.groupBy(*_CUBE).agg(*salt_count_agg)))
        salted_visits = join_lookup(visits, salt_counts, _CUBE).selectExpr(
            *_VISIT, "pmod(xxhash64(x, y, z), copies) AS copy"
        )
        candidate_sites = join_lookup(
            self.locate(self.sites), salt_counts, _CUBE, "inner"
        )
        replicated_sites = candidate_sites.selectExpr(
            "*", "explode(sequence(0, copies - 1)) AS copy"
        )

        details_schema = self.sites.drop(*_AXES).schema
        found_ddl = f"found array<struct<millimetres bigint, {details_schema.toDDL()}, distance_m double>>"
        search = partial(
            _search_cube,
            details=details_schema.names,
            count=self.count,
            radius_m=self.radius_m,
        )
        cogrouped = salted_visits.groupBy(*_CUBE, "copy").cogroup(
            replicated_sites.groupBy(*_CUBE, "copy")
        )
        return cogrouped.applyInArrow(search, f"{visits.schema.toDDL()}, {found_ddl}")


def _search_cube(
    visits: pa.Table,
    sites: pa.Table,
    *,
    details: list[str],
    count: int,
    radius_m: float,
) -> pa.Table:
    """Return one cube's visits, each with its updated search radius and up to ``count`` nearest sites in that cube."""
    sites = sites.sort_by("id")
    origin_coords, site_coords = (
        np.array([table[axis].to_numpy() for axis in _AXES])
        for table in (visits, sites)
    )
    distances_mm, nearest_idx = np.divmod(
        _find_nearest_sites(origin_coords, site_coords, count), 2**_PLACE_BITS
    )
    within_radius = distances_mm <= radius_m * 1000
    origin_idx = np.nonzero(within_radius)[0]
    site_idx = nearest_idx[within_radius]
    distances_m = _distance_metres(
        origin_coords[:, origin_idx] - site_coords[:, site_idx]
    )

    columns = {
        "millimetres": distances_mm[within_radius],
        **{name: sites[name].take(site_idx) for name in details},
    }
    matches = (
        pa.table({**columns, "distance_m": distances_m})
        .to_struct_array()
        .combine_chunks()
    )
    matches_per_visit = pa.ListArray.from_arrays(
        np.searchsorted(origin_idx, np.arange(len(visits) + 1)), matches
    )
    search_radius = np.minimum(
        visits["reach"].to_numpy(), distances_mm[:, -1] / 1000 + _SLACK_M
    )
    return pa.table(
        {
            **{name: visits[name] for name in _VISIT},
            "reach": search_radius,
            "found": matches_per_visit,
        }
    )


def _find_nearest_sites(
    origins: np.ndarray, places: np.ndarray, count: int
) -> np.ndarray:
    """Return each origin's ``count`` nearest sites as integers that pack the distance in millimetres and the site index.

    Ties go to the lower index, so an origin stops early once nothing in the bounding box of ``places`` could be
    nearer. Points too close together for the grid to split therefore cost one batch each, however many there are.
    """
    top_k = np.full((origins.shape[1], count), _NOTHING)
    if not places.size:
        return top_k
    nearest_in_bbox = origins.clip(
        places.min(axis=1, keepdims=True), places.max(axis=1, keepdims=True)
    )
    lower_bound_mm = _distance_millimetres(origins - nearest_in_bbox)
    active_idx = np.arange(len(top_k))
    for site_offset in range(0, places.shape[1], _POINTS_PER_STEP):
        site_batch = places[:, None, site_offset : site_offset + _POINTS_PER_STEP]
        site_idx = site_offset + np.arange(site_batch.shape[2])
        for origin_offset in range(0, len(active_idx), _POINTS_PER_STEP):
            origin_idx = active_idx[origin_offset : origin_offset + _POINTS_PER_STEP]
            packed_keys = (
                _distance_millimetres(origins[:, origin_idx, None] - site_batch)
                << _PLACE_BITS
                | site_idx
            )
            top_k[origin_idx] = np.partition(
                np.hstack([top_k[origin_idx], packed_keys]), count - 1
            )[:, :count]
        active_idx = active_idx[
            top_k[active_idx, -1] >> _PLACE_BITS > lower_bound_mm[active_idx]
        ]
    return top_k


def _distance_metres(differences: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt((differences**2).sum(axis=0)) / (2 * EARTH_RADIUS_M))
    )


def _distance_millimetres(differences: np.ndarray) -> np.ndarray:
    return (_distance_metres(differences) * 1000 + 0.5).astype(np.int64)
