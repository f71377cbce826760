"""Bootstrapped medians without resampling the rows.

The k-th order statistic of n uniform draws follows Beta(k, n - k + 1). The rank of each resample's
median can therefore be sampled directly, so the cost per resample is independent of group size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rentyield.functions.expressions import aliased_columns
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates


def bootstrap_medians(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_col: str,
    draws: int,
    seed: int = 0,
) -> DataFrame:
    """Return the median ``value_col`` of a resample with replacement for each integer ``group_col`` and ``draw``.

    The result depends only on the values and the seed. ``df`` is scanned more than once.
    """
    group_sizes = df.groupBy(*aliased_columns(group_id=group_col)).agg(
        *aliased_columns(size="count(*)")
    )
    sample_ranks = partial(_sample_median_ranks, draws=draws, seed=seed)
    # Repartition first, since each of these few rows expands into thousands.
    repartitioned_df = group_sizes.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "group_id"
    )
    median_ranks = repartitioned_df.mapInPandas(
        sample_ranks, f"{group_col} bigint, draw int, rank bigint"
    )
    ranked_df = with_running_aggregates(
        df, [group_col], [value_col, id_col], rank=RunningAggregate("sum", "1")
    )
    return (
        median_ranks.join(ranked_df, [group_col, "rank"])
        .groupBy(group_col, "draw")
        .agg(*aliased_columns(**{value_col: f"avg({value_col})"}))
    )


def _sample_median_ranks(
    batches: Iterator[pd.DataFrame], draws: int, seed: int
) -> Iterator[pd.DataFrame]:
    """Sample the 0-based rank of each resample's median, or both middle ranks if the group size is even."""
    for batch in batches:
        for group_id, size in batch.itertuples(index=False):
            rng = np.random.default_rng([seed, group_id % 2**64])
            median_rank = (size + 1) // 2
            positions = rng.beta(median_rank, size - median_rank + 1, draws)
            if size % 2 == 0:
                upper_positions = positions + (1 - positions) * rng.beta(
                    1, size - median_rank, draws
                )
                positions = np.concatenate([positions, upper_positions])
            ranks = np.minimum((positions * size).astype(np.int64), size - 1)
            yield pd.DataFrame(
                {
                    0: group_id,
                    1: np.arange(len(ranks), dtype=np.int32) % draws,
                    2: ranks,
                }
            )
