"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, 2004).

A source sampled at 1.4 times its size includes every document once, and a second time with probability
0.4. Independent draws would deviate randomly from the target. The *flight phase* instead moves the inclusion
probabilities randomly towards 0 or 1, only in directions that preserve the expected word and document
counts. At most two documents remain undecided, and the *landing phase* rounds their probabilities.

The flight phase runs on bounded-size blocks of each source. Undecided documents are regrouped into fewer
blocks and processed again until a single block remains for the landing phase. As a result, the error does
not grow with the size of the source, and no task has to hold an entire source.
"""

from functools import reduce
from itertools import chain, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.llm.corpus import (
    ROW_KEY,
    null_safe_join,
    select_keyed_rows,
    select_keyed_texts,
    with_counts,
)
from rentyield.operators.lookup import join_lookup, pin
from rentyield.sources.workspace import materialize

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"
# Balancing constraints (word count and document count). A block leaves at most one undecided document for each.
BALANCED_TOTALS = 2
TOLERANCE = 1e-9


def measure_documents(docs: DataFrame, size: str = WORD_COUNT) -> DataFrame:
    """Return the sampling units: the row key, ``source`` and ``size`` of each document.

    ``size`` is a SQL expression over ``docs``, such as a token count column. Null or negative values count as 0.
    Duplicate rows form one unit with their total size and are sampled together. A null source is its own group.
    """
    doc_sizes = select_keyed_texts(
        docs, "source", f"CAST(greatest({size}, 0) AS BIGINT) AS size"
    )
    return materialize(
        doc_sizes.groupBy(*ROW_KEY, "source").agg(*aliased_columns(size="sum(size)"))
    )


def compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Allocate ``share`` of the corpus size to the sources in proportion to ``weights`` (source, weight).

    Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is redistributed to the
    other sources by weight. Sources without a positive weight get a target of 0. Duplicate weight rows are summed.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError("share cannot be negative, and max_repeats is at least 1")
    sizes = units.groupBy("source").agg(
        *aliased_columns(source_size="sum(size)", documents="count(*)")
    )
    source_weights = weights.groupBy("source").agg(
        *aliased_columns(weight="sum(CAST(weight AS DOUBLE))")
    )
    clamped_weight = column_map(weight="greatest(nanvl(weight, 0), 0)")
    sources = pin(
        null_safe_join(sizes, source_weights, ["source"], "left").withColumns(
            clamped_weight
        )
    )
    max_target = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= max_target
        remaining_size = F.sum(
            F.col("source_size") * share - F.when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(F.col("weight") * scale, max_target)
            )
        scale = next_scale


def balanced_sample(
    units: DataFrame, targets: DataFrame, seed: int = 0, block_size: int = 512
) -> DataFrame:
    """Draw a balanced sample, adding ``copies``, ``taken`` (sampled size), ``source_size`` and ``target`` to each unit.

    A source deviates from its target by at most half of one document, nearly always a small one. The result
    depends only on the rows and the seed, not on row order or partitioning.
    """
    if block_size < 4 * BALANCED_TOTALS:
        raise ValueError(f"block_size is at least {4 * BALANCED_TOTALS}")
    sampling_rate = "coalesce(try_divide(target, source_size), 0)"
    undecided = join_lookup(units, targets, ["source"], "inner").selectExpr(
        *units.columns,
        "source_size",
        "target",
        f"floor({sampling_rate}) AS whole",
        f"{sampling_rate} - whole AS chance",
        f"ceil(documents / {block_size}) AS blocks",
    )
    decided = []
    while not decided or not undecided.isEmpty():
        hashed = undecided.withColumn(
            "draw", F.xxhash64(*ROW_KEY, F.lit(seed), F.lit(len(decided)))
        )
        bucketed = hashed.withColumn("block", F.pmod("draw", "blocks"))
        sampled = materialize(
            bucketed.groupBy("source", "block").applyInArrow(
                _sample_block, bucketed.schema
            )
        )
        decided.append(sampled.where("chance IN (0, 1)"))
        next_block_count = column_map(
            blocks=f"ceil(blocks * {BALANCED_TOTALS} / {block_size})"
        )
        undecided = sampled.where("chance NOT IN (0, 1)").withColumns(next_block_count)
    return reduce(DataFrame.unionByName, decided).selectExpr(
        *units.columns,
        "source_size",
        "target",
        "whole + CAST(chance AS BIGINT) AS copies",
        "copies * size AS taken",
    )


def materialize_sample(
    docs: DataFrame, sample: DataFrame, covers_docs: bool = False
) -> DataFrame:
    """Build the mixed corpus with one row per sampled copy of a document, numbered from 1 in ``copy``.

    If ``docs`` already has that column, it is preserved and the first unused of ``copy_2``, ``copy_3``, ... is used.
    Set ``covers_docs`` only if ``sample`` has a unit for every row, selected or not. This avoids shuffling most texts.
    """
    existing_cols = {column.lower() for column in docs.columns}
    copy_col = next(
        name
        for name in chain(["copy"], map("copy_{}".format, count(2)))
        if name not in existing_cols
    )
    rows = select_keyed_rows(docs, "source")
    keys = [*ROW_KEY, "source"]
    copies = sample.select(*keys, "copies")
    joined = (
        with_counts(rows, copies, keys, "copies")
        if covers_docs
        else null_safe_join(rows, copies, keys)
    )
    return joined.where("copies > 0").selectExpr(
        "row.*", f"explode(sequence(1, copies)) AS {copy_col}"
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two probabilities to 0 or 1, exactly preserving each expectation and both totals.

    Each step shifts the first undecided unit and adjusts all later ones to compensate. If units are sorted
    by descending size, those left for the landing phase are small.
    """
    probs = _snap_probabilities(probs)
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    while len(undecided) > 1:
        current = probs[undecided]
        direction = _null_space_direction(sizes[undecided], current * (1 - current))
        if direction is None:
            undecided = undecided[1:]
            continue
        to_one = direction / (1 - current)
        to_zero = -direction / current
        max_forward = 1 / max(to_one.max(), to_zero.max())
        max_backward = -1 / min(to_one.min(), to_zero.min())
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probs[undecided] = current = _snap_probabilities(current + step * direction)
        undecided = undecided[(current > 0) & (current < 1)]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimize the error in total size, then in document count."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    errors = [
        np.array(vertex) - probs[undecided]
        for vertex in product((0.0, 1.0), repeat=len(undecided))
    ]
    rounded = probs.copy()
    rounded[undecided] += min(
        errors, key=lambda error: (abs(error @ sizes[undecided]), abs(error.sum()))
    )
    return rounded.round()


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    probs = run_flight_phase(
        block["chance"].to_numpy(),
        sizes,
        np.random.default_rng(abs(block["draw"][0].as_py())),
    )
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _null_space_direction(
    sizes: np.ndarray, variances: np.ndarray
) -> np.ndarray | None:
    """Return a direction that adds 1 to the first unit and preserves both totals, moving low-variance units least."""
    other_sizes = sizes[1:]
    weights = variances[1:] / variances[1:].sum()
    if other_sizes.min() == other_sizes.max():
        return np.concatenate([[1], -weights]) if sizes[0] == other_sizes[0] else None
    # Center twice so that rounding error from large, nearly equal sizes does not affect the totals.
    deviations = sizes - other_sizes[0]
    deviations -= weights @ deviations[1:]
    slope = deviations[0] / (weights @ deviations[1:] ** 2)
    return np.concatenate([[1], -weights * (1 + slope * deviations[1:])])


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    rounded = probs.round()
    return np.where(np.abs(probs - rounded) < TOLERANCE, np.abs(rounded), probs)
