"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge points from a ``node`` to a smaller ``root``. Both steps preserve connectivity and never increase the edge
count; after a polylogarithmic number of steps every component is a star around its smallest node. Neighbourhoods
are only aggregated to their minimum and joined back, so a high-degree node's neighbours are never collected.
"""

from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns, rows
from rentyield.llm.corpus import null_safe_join, with_shuffle_hint
from rentyield.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, the smallest node in its component."""
    oriented = (
        pairs.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = materialize(oriented.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``. An isolated node is its own root."""
    return nodes.join(with_shuffle_hint(components), "node", "left").selectExpr(
        *nodes.columns, "coalesce(root, node) AS root"
    )


def _min_root_by_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = null_safe_join(
        edges,
        with_shuffle_hint(_min_root_by_node(edges).withColumnRenamed("node", "root")),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(
        edges, with_shuffle_hint(_min_root_by_node(edges)), ["node"]
    )
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        rows([("node", "true"), ("root", "false")], "vertex", "points")
    )
    vertex_flags = endpoints.groupBy("vertex").agg(
        *aliased_columns(knotted="bool_or(points) AND count(*) > 1")
    )
    return vertex_flags.where("knotted").isEmpty()
