"""Convex hulls of grouped points, and a grid-indexed point-in-polygon join.

Coordinates are integers below 2^29, so all geometric predicates are exact. The hull of a union is the hull of the
partial hulls. Each task therefore reduces its points to hull vertices before the shuffle, and hulls are merged in two
stages. Even a skewed group with a third of all points shuffles only a few vertices per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.operators.lookup import join_lookup

# Approximate number of new points a task buffers before reducing them to hull vertices.
BUFFER_POINTS = 2**19
# Number of salt buckets that a group's vertices are spread over in the first merge stage.
MERGE_SHARES = 64
_COLUMNS = ("key", "x", "y", "points")
_CORNERS = "key long, x long, y long, points long, place long"


def compute_convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Compute the point count, convex hull and ``area`` per integer ``key``. Keys, ``x`` and ``y`` must be non-null.

    ``corners`` lists the vertices anticlockwise from the smallest x, then y. Vertices are deduplicated, and
    collinear points along an edge are excluded. Groups whose points are all collinear are dropped.
    """
    vertices = points.selectExpr(
        f"bigint({key}) AS key", "bigint(x) AS x", "bigint(y) AS y", "1L AS points"
    )
    vertices = vertices.mapInArrow(_reduce_to_hull_vertices, _CORNERS)
    for num_buckets in (MERGE_SHARES, 1):
        vertices = vertices.repartition(
            "key", F.expr(f"pmod(xxhash64(x, y), {num_buckets})")
        ).mapInArrow(_reduce_to_hull_vertices, _CORNERS)
    hulls = vertices.groupBy(*aliased_columns(**{key: "key"})).agg(
        *aliased_columns(
            points="sum(points)",
            corners="sort_array(collect_list(struct(place, struct(x, y) AS corner))).corner",
        )
    )
    twice_area = f"aggregate({_edges_expr()}, 0L, (sum, edge) -> sum + {_edge_side_expr('corners[0].x', 'corners[0].y')})"
    return hulls.where("size(corners) > 2").withColumns(
        column_map(area=f"{twice_area} / 2")
    )


def with_containing_hulls(
    points: DataFrame, outlines: DataFrame, key: str, cell_size: int
) -> DataFrame:
    """Add ``holders``, the ``(area, key)`` of each hull that contains the point (boundary included), smallest first.

    A grid index maps each cell to the hulls that overlap it, keeping only the edges that cross the cell.
    The index is broadcast if it is small, and points in cells fully inside a hull need no edge tests.
    """
    if cell_size < 1:
        raise ValueError("a cell is at least one unit wide")
    cell_columns = {f"_cell_{axis}": axis for axis in "xy"}
    hull_cells = outlines.selectExpr(
        f"struct(area, {key}) AS holder", "corners", f"{_edges_expr()} AS edges"
    )
    for name, axis in cell_columns.items():
        first_cell, last_cell = (
            f"floor({bound_func}(corners.{axis}) / {cell_size})"
            for bound_func in ("array_min", "array_max")
        )
        hull_cells = hull_cells.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS {name}"
        )
    side_at_origin = _edge_side_expr(
        *(f"{name} * {cell_size}" for name in cell_columns)
    )
    min_side, max_side = (
        f"{side_at_origin} + ({bound_func}(edge.a, 0) + {bound_func}(edge.b, 0)) * {cell_size - 1}"
        for bound_func in ("least", "greatest")
    )
    entries = aliased_columns(
        _entries=f"collect_list(struct(holder, filter(edges, edge -> {min_side} < 0) AS edges))"
    )
    grid_index = (
        hull_cells.where(f"forall(edges, edge -> {max_side} >= 0)")
        .groupBy(*cell_columns)
        .agg(*entries)
    )

    keyed_points = points.withColumns(
        column_map(
            **{
                name: f"floor({axis} / {cell_size})"
                for name, axis in cell_columns.items()
            }
        )
    )
    containing_hulls = f"filter(nvl(_entries, array()), entry -> forall(entry.edges, edge -> {_edge_side_expr('x', 'y')} >= 0))"
    joined_df = join_lookup(keyed_points, grid_index, list(cell_columns)).withColumns(
        column_map(holders=f"sort_array({containing_hulls}.holder)")
    )
    return joined_df.drop("_entries", *cell_columns)


def compute_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Compute the ordered hull vertices for each key from rows of (key, x, y, weight).

    Each key's total weight is assigned to its first vertex. Collinear points reduce to their two endpoints.
    """
    points = points[np.lexsort(points[:, 2::-1].T)]
    weights = np.add.reduceat(
        points[:, 3], np.flatnonzero(_run_start_mask(points[:, :1]))
    )
    points = points[_run_start_mask(points[:, :3])]
    lower = _build_monotone_chain(points)
    upper = _build_monotone_chain(points[::-1])
    is_endpoint = _run_start_mask(upper[:, :1]) | _run_start_mask(upper[::-1, :1])[::-1]
    vertices = np.concatenate([lower, upper[~is_endpoint]])
    vertices = vertices[np.argsort(vertices[:, 0], kind="stable")]
    vertices[:, 3] = 0
    vertices[_run_start_mask(vertices[:, :1]), 3] = weights
    return vertices


def _run_start_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    return np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]


def _build_monotone_chain(chain: np.ndarray) -> np.ndarray:
    """Build Andrew's monotone chain for all keys at once, repeatedly dropping points that are not left turns."""
    finished_chains = []
    while len(chain):
        key_diffs, dx, dy = np.diff(chain[:, :3], axis=0).T
        non_left_turns = (
            np.flatnonzero(
                (key_diffs[:-1] == 0)
                & (key_diffs[1:] == 0)
                & (dx[:-1] * dy[1:] <= dy[:-1] * dx[1:])
            )
            + 1
        )
        changed_keys = chain[non_left_turns, 0]
        chain = np.delete(chain, non_left_turns, axis=0)
        is_active = np.isin(chain[:, 0], changed_keys)
        finished_chains.append(chain[~is_active])
        chain = chain[is_active]
    return np.concatenate(finished_chains)


def _reduce_to_hull_vertices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_new_points = [], 0
    for batch in filter(len, batches):
        buffer.append(np.column_stack([batch[name].to_numpy() for name in _COLUMNS]))
        num_new_points += len(batch)
        if num_new_points >= max(BUFFER_POINTS, len(buffer[0])):
            buffer = [compute_hull_vertices(np.concatenate(buffer))]
            num_new_points = 0
    if buffer:
        vertices = compute_hull_vertices(np.concatenate(buffer))
        yield pa.record_batch(
            dict(zip(_COLUMNS, vertices.T, strict=True))
            | {"place": np.arange(len(vertices))}
        )


def _edges_expr() -> str:
    """Return SQL for the line coefficients of each edge in ``corners``; ``_edge_side_expr`` is positive inside."""
    line = "struct(p.y - q.y AS a, q.x - p.x AS b, p.x * q.y - q.x * p.y AS c)"
    return f"zip_with(corners, array_append(slice(corners, 2, size(corners)), corners[0]), (p, q) -> {line})"


def _edge_side_expr(x: str, y: str) -> str:
    return f"(edge.a * ({x}) + edge.b * ({y}) + edge.c)"
