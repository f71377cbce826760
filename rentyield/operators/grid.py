"""Latitude/longitude grid operations: assign points to cells, find neighbours and label connected components."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from rentyield.functions.expressions import column_map, aliased_columns, quoted, rows
from rentyield.functions.geo import HAS_COORDINATES, grid_cell
from rentyield.functions.parsing import without_nan
from rentyield.operators.lookup import join_lookup
from rentyield.schema import require_columns
from rentyield.sources.workspace import materialize

CELL_COLUMNS = ["cell_y", "cell_x"]
MAP_CELLS_PER_DEGREE = 100
MAX_MARKER_SIZE = 15

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]
# Tiles are 2 ** bits cells wide. The largest covers the whole grid once coordinates are offset to be non-negative.
_TILE_BITS = (8, 11, 14, 17, 20, 23, 26, 32)
_GRID_OFFSET = 2**30


def assign_grid_cells(
    points: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Filter to rows with valid coordinates and add ``cell_y`` and ``cell_x``."""
    return points.where(HAS_COORDINATES).withColumns(
        column_map(**grid_cell(cells_per_degree))
    )


def build_grid_layer(
    points: DataFrame,
    colour: Sequence[str] = (),
    cells_per_degree: int = MAP_CELLS_PER_DEGREE,
    **extra_aggs: str,
) -> DataFrame:
    """Build one marker per cell and ``colour`` category, with its count, centroid and any extra aggregates."""
    marker_aggs = aliased_columns(
        listings="count(*)",
        mean_latitude="avg(latitude)",
        mean_longitude="avg(longitude)",
        **extra_aggs,
    )
    return (
        assign_grid_cells(points, cells_per_degree)
        .groupBy(*CELL_COLUMNS, *colour)
        .agg(*marker_aggs)
    )


def build_point_layer(
    points: DataFrame, colour: str | None = None, size: str | None = None
) -> DataFrame:
    """Build one marker per row with valid coordinates. Outputs for an omitted ``colour`` or ``size`` are null.

    A numeric ``colour`` populates ``colour_value`` and its range over the layer; other types populate ``colour_category``.
    Marker area is proportional to the ``size`` value, and negative values give a null ``marker_size``.
    """
    require_columns(
        points,
        filter(None, ["id", "latitude", "longitude", colour, size]),
        "the points",
    )
    is_numeric = colour and isinstance(points.schema[colour].dataType, NumericType)
    markers = points.where(HAS_COORDINATES).selectExpr(
        "id",
        "latitude",
        "longitude",
        f"string({quoted(colour) if colour and not is_numeric else 'NULL'}) AS colour_category",
        f"{without_nan(quoted(colour) if is_numeric else 'NULL')} AS colour_value",
        f"{without_nan(quoted(size) if size else 'NULL')} AS size",
    )
    bounds = markers.agg(
        *aliased_columns(
            colour_low="min(colour_value)",
            colour_high="max(colour_value)",
            largest="max(size)",
        )
    )
    marker_size = f"CASE WHEN size = 0 THEN 0 WHEN size > 0 THEN {MAX_MARKER_SIZE} * sqrt(size / largest) END"
    return join_lookup(markers, bounds, []).selectExpr(
        "* EXCEPT (size, largest)", f"{marker_size} AS marker_size"
    )


def find_adjacent_cells(cells: DataFrame, column: str) -> DataFrame:
    """Return one row per unordered pair of cells that share an edge or a corner.

    Each row has the two ``column`` values as ``one`` and ``other``, the first cell's coordinates and the
    offset ``dy``, ``dx`` to the second.
    """
    offsets_df = cells.selectExpr(
        f"{column} AS one", *CELL_COLUMNS, rows(_FORWARD_NEIGHBOUR_OFFSETS, "dy", "dx")
    )
    candidates = offsets_df.withColumns(
        column_map(other_y="cell_y + dy", other_x="cell_x + dx")
    )
    neighbours = cells.selectExpr(
        f"{column} AS other", "cell_y AS other_y", "cell_x AS other_x"
    )
    return candidates.join(neighbours, ["other_y", "other_x"]).drop(
        "other_y", "other_x"
    )


def label_connected_components(cells: DataFrame) -> DataFrame:
    """Assign each cell the smallest ``label`` in its connected component. Input labels must be unique.

    Adjacent cells are merged within small tiles first. Links that cross a tile boundary are deferred to
    a larger tile, which processes only those links. The grid therefore bounds both the number of passes
    and each task's input, regardless of component shape or size. ``cells`` is scanned more than once.
    """
    y = f"(cell_y + {_GRID_OFFSET})"
    x = f"(cell_x + {_GRID_OFFSET})"
    differing_bits = f"({y} ^ ({y} + dy)) | ({x} ^ ({x} + dx))"
    smallest_tile = " ".join(
        f"WHEN shiftright({differing_bits}, {bits}) = 0 THEN {bits}"
        for bits in _TILE_BITS
    )
    links = materialize(
        find_adjacent_cells(cells, "label").selectExpr(
            "one",
            "other",
            f"CASE {smallest_tile} END AS bits",
            f"shiftright({y}, bits) AS tile_y",
            f"shiftright({x}, bits) AS tile_x",
        )
    )
    for (bits,) in sorted(links.select("bits").distinct().collect()):
        links_by_tile = (
            links.where(f"bits = {bits}").distinct().groupBy("tile_y", "tile_x")
        )
        label_mapping = materialize(
            links_by_tile.applyInPandas(_merge_labels, "old bigint, new bigint")
        )
        cells = _relabel(cells, "label", label_mapping)
        links = _relabel(
            _relabel(links.where(f"bits > {bits}"), "one", label_mapping),
            "other",
            label_mapping,
        )
    return cells


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node from 0 to ``num_nodes - 1``, return the smallest node in its connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_labels(links: pd.DataFrame) -> pd.DataFrame:
    labels, nodes = np.unique(
        np.concatenate([links["one"], links["other"]]), return_inverse=True
    )
    merged_labels = labels[find_component_roots(*np.split(nodes, 2), len(labels))]
    return pd.DataFrame({"old": labels, "new": merged_labels})[labels != merged_labels]


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined_df = df.join(label_mapping.toDF(column, "new"), column, "left")
    return joined_df.withColumns(
        column_map(**{column: f"coalesce(new, {column})"})
    ).drop("new")
