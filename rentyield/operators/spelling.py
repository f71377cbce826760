"""Map rare spellings to canonical ones with an edit-distance join on deletion keys (based on Bocek et al., 2007).

Two names within k edits share a *deletion variant*, formed by deleting at most k characters from each, so an equi-join
on variants finds them without a cross join. Names that produce a variant from the same deletion positions are
equidistant from any name matched through it. Only the most frequent is kept as a candidate, which bounds the join
fan-out even for a variant shared by thousands of names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns, quoted
from rentyield.operators.lookup import join_lookup
from rentyield.sources.workspace import materialize

# Deletion variants are built from a prefix of this length, which bounds their number. No match is lost: two names
# within k edits have all but k of these characters in common, so their prefixes also share a variant.
KEYED_CHARACTERS = 24


def build_spelling_corrections(
    frame: DataFrame,
    column: str,
    by: Sequence[str] = (),
    max_edits: int = 2,
    min_ratio: int = 10,
    genuine: Sequence[str] = (),
) -> DataFrame:
    """Return each non-null ``spelling`` of a column per group, with its row count ``n``, ``repaired`` and ``distance``.

    A spelling's *name* is its trimmed, lowercase form, and a name's *label* is its most frequent spelling. Each name
    links to the nearest, then most frequent, name within ``max_edits`` that has at least ``min_ratio`` times its row
    count. ``repaired`` is the label of the canonical name at the end of the chain of links, and ``distance`` is the
    edit distance to that name. Remaining ties are broken by code point order.

    A rare but valid name can resemble a common one, such as Rye and Lyme. ``genuine`` is an allowlist of spellings
    whose names are never linked to another name in any group; other names may still link to them.
    """
    if not 0 <= max_edits <= 3 or min_ratio < 2:
        raise ValueError("max_edits lies between 0 and 3, and min_ratio is at least 2")
    raw_spellings = frame.selectExpr(*by, f"{quoted(column)} AS spelling").where(
        "spelling IS NOT NULL"
    )
    spelling_counts = raw_spellings.groupBy(*by, "spelling").agg(
        *aliased_columns(n="count(*)")
    )
    spellings = materialize(
        spelling_counts.withColumns(column_map(name="lower(trim(spelling))"))
    )
    name_aggregates = aliased_columns(
        total="sum(n)", label="min(struct(-n, spelling)).spelling"
    )
    names = materialize(spellings.groupBy(*by, "name").agg(*name_aggregates))
    links = _find_canonical_links(names.drop("label"), by, max_edits, min_ratio)
    root_links = _compress_paths(
        links.where(
            ~F.col("name").isin(
                [F.lower(F.trim(F.lit(spelling))) for spelling in genuine]
            )
        ),
        by,
    )
    resolved = join_lookup(spellings, root_links, [*by, "name"]).withColumns(
        column_map(usual="nvl(usual, name)")
    )
    labelled = join_lookup(
        resolved,
        names.selectExpr(*by, "name AS usual", "label AS repaired"),
        [*by, "usual"],
    )
    distance_expr = "if(name = usual, 0, levenshtein(name, usual)) AS distance"
    return labelled.selectExpr(*by, "spelling", "n", "repaired", distance_expr)


def apply_spelling_corrections(
    frame: DataFrame, column: str, corrections: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace the values of ``column`` with their ``repaired`` spellings, keeping every row of ``frame``."""
    replacements = corrections.where("repaired != spelling").select(
        *by, *aliased_columns(**{column: "spelling"}, _repaired="repaired")
    )
    column_updates = column_map(**{column: f"nvl(_repaired, {quoted(column)})"})
    return (
        join_lookup(frame, replacements, [*by, column])
        .withColumns(column_updates)
        .drop("_repaired")
    )


def _with_deletion_variants(names: DataFrame, max_edits: int) -> DataFrame:
    """Explode each name into one row per way of deleting at most ``max_edits`` characters.

    ``remnant`` holds the variant, and ``cuts`` tracks the deletion positions in ascending order, padded with zeros.
    """
    variants = names.selectExpr(
        "*",
        f"left(name, {KEYED_CHARACTERS}) AS remnant",
        "array(1) AS cuts",
        "1 AS cut",
    )
    positions_expr = (
        "if(cut BETWEEN 1 AND length(remnant), sequence(cut, length(remnant)), array())"
    )
    column_updates = column_map(
        remnant="if(cut = 0, remnant, overlay(remnant, '', cut, 1))",
        cuts="array_append(cuts, cut)",
    )
    for _ in range(max_edits):
        variants = variants.selectExpr(
            "* EXCEPT (cut)", f"explode(array_append({positions_expr}, 0)) AS cut"
        ).withColumns(column_updates)
    return variants.drop("cut")


def _find_canonical_links(
    names: DataFrame, by: Sequence[str], max_edits: int, min_ratio: int
) -> DataFrame:
    """Link each ``name`` to its best correction candidate, ``usual``, omitting names that have none."""
    # Equal deletion positions say nothing about characters after the prefix, so longer names stay separate candidates.
    long_name_key = aliased_columns(
        alone=f"if(length(name) > {KEYED_CHARACTERS - max_edits}, name, NULL)"
    )
    candidates = (
        _with_deletion_variants(names.where(f"total >= {min_ratio:d}"), max_edits)
        .groupBy(*by, "remnant", "cuts", *long_name_key)
        .agg(*aliased_columns(offer="min(struct(-total AS rarity, name))"))
    )
    query_variants = _with_deletion_variants(names, max_edits).drop("cuts")
    return (
        join_lookup(
            query_variants,
            candidates.select(*by, "remnant", "offer"),
            [*by, "remnant"],
            "inner",
        )
        .where(f"-offer.rarity >= {min_ratio:d} * total")
        .withColumns(column_map(edits=f"levenshtein(name, offer.name, {max_edits:d})"))
        .where("edits >= 0")
        .groupBy(*by, "name")
        .agg(*aliased_columns(usual="min(struct(edits, offer)).offer.name"))
    )


def _compress_paths(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Resolve each link to its root by pointer jumping.

    Every link leads to a more frequent name, so this converges in a few iterations.
    """
    while True:
        links = materialize(links)
        with_next_hop = join_lookup(
            links,
            links.selectExpr(*by, "name AS usual", "usual AS further"),
            [*by, "usual"],
        )
        if with_next_hop.where("further IS NOT NULL").isEmpty():
            return links
        links = with_next_hop.selectExpr(*by, "name", "nvl(further, usual) AS usual")
