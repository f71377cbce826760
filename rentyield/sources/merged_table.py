"""A merge-on-read table that supports batched upserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentyield.functions.expressions import quoted
from rentyield.operators.lookup import join_lookup, is_broadcastable, pin
from rentyield.operators.ordered import get_latest_rows
from rentyield.sources.buckets import BucketedTable, publish_bucketed, read_bucketed
from rentyield.sources.store import Commit, list_commits, publish
from rentyield.sources.workspace import materialize

COMPACTED = "compacted"
MERGE_NUMBER = "merge_number"
# Maximum number of key ranges pushed down to the scan in a filtered read.
MAX_PUSHDOWN_RANGES = 16


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per ``key``: the highest ``version``, with ties broken by the latest batch.

    A merge writes only its own rows, so its cost scales with the batch rather than the table; rows are
    deduplicated on read. After ``compact_after`` batches, the latest rows are compacted into a new base to keep
    reads fast. The base is bucketed by key, so later batches of any size can be repartitioned to match it
    without shuffling the base. Files are sorted by key, so selective reads skip most Parquet pages.
    Deletes are stored as tombstones, which must be retained so that a late-arriving older row cannot
    restore a deleted key.

    Set ``bucket_columns`` to bucket by only that many leading key columns, so that reads by those columns also use
    the buckets. Use it only when the number of rows per key prefix is bounded.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    version: Sequence[str] = ()
    compact_after: int = 16
    bucket_columns: int | None = None

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Keys in ``df`` must be unique."""
        if not self.exists():
            self.replace_with(df)

    def replace_with(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, whose keys must be unique. Earlier batch IDs still count as applied."""
        self._store_base(df.withColumn(MERGE_NUMBER, F.lit(0)))

    def merge(self, changes_df: DataFrame, batch_id: str) -> DataFrame:
        """Apply a batch atomically and return its stored rows. Idempotent per ``batch_id``."""
        commits = list_commits(self.spark, self.folder)
        for commit in commits:
            if commit.label == batch_id:
                return self.spark.read.parquet(commit.path).drop(MERGE_NUMBER)
        if len(_commits_since_compaction(commits)) > self.compact_after:
            self._store_base(self._winners(commits))
        if self.version:
            changes_df = get_latest_rows(changes_df, self.key, self.version)
        batch_df = changes_df.withColumn(
            MERGE_NUMBER, F.lit(commits[-1].number if commits else 0)
        )
        return publish(
            batch_df.sortWithinPartitions(*self.key), self.folder, label=batch_id
        ).drop(MERGE_NUMBER)

    def read(self, only: DataFrame | None = None, clustered: bool = False) -> DataFrame:
        """Return the latest row for each key, including tombstones.

        Args:
            only: values of the leading key columns to filter by.
            clustered: repartition by the first key column alone, so that a later aggregation on it avoids a
                second shuffle. Use only when the number of rows per value of that column is bounded.
        """
        return self._winners(
            list_commits(self.spark, self.folder), only, clustered
        ).drop(MERGE_NUMBER)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(list_commits(self.spark, self.folder))

    def _store_base(self, df: DataFrame) -> None:
        publish_bucketed(df, self.folder, self.key[: self.bucket_columns], COMPACTED)

    def _winners(
        self,
        commits: list[Commit],
        only: DataFrame | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        base, *deltas = _commits_since_compaction(commits)
        stored_df = self.spark.read.parquet(
            base.path, *(commit.path for commit in deltas)
        )
        if only is not None:
            stored_df = self._asked_for(
                base, deltas, stored_df, pin(materialize(only.distinct()))
            )
        elif base.label == COMPACTED and deltas and not clustered:
            base_df = self.spark.read.schema(stored_df.schema).parquet(base.path)
            changes_df = self.spark.read.schema(stored_df.schema).parquet(
                *(commit.path for commit in deltas)
            )
            changed_keys = pin(materialize(changes_df.select(*self.key).distinct()))
            # If the changed keys can be broadcast, unchanged rows avoid a shuffle.
            if is_broadcastable(changed_keys):
                affected_df = join_lookup(
                    base_df, changed_keys, self.key, "left_semi"
                ).union(changes_df)
                return join_lookup(base_df, changed_keys, self.key, "left_anti").union(
                    self._latest(affected_df)
                )
            # Deltas that have outgrown the base would overfill its buckets, and dominate the shuffle anyway.
            bucketed = read_bucketed(self.spark, base.path, stored_df.schema, self.key)
            if bucketed and bucketed.has_room_for(changed_keys.count()):
                return self._overlay(bucketed, base_df, changes_df)
        return self._latest(
            stored_df.repartition(self.key[0]) if clustered else stored_df
        )

    def _asked_for(
        self, base: Commit, deltas: list[Commit], df: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Return all row versions matching ``keys``, trying a bucketed join if ``keys`` is too large to broadcast."""
        if is_broadcastable(keys):
            return join_lookup(
                df.where(_build_range_predicate(keys, self.key[0])),
                keys,
                keys.columns,
                "left_semi",
            )
        bucketed = read_bucketed(self.spark, base.path, df.schema, self.key)
        if (
            not bucketed
            or set(bucketed.key) != set(keys.columns)
            or not bucketed.has_room_for(keys.count())
        ):
            return join_lookup(df, keys, keys.columns, "left_semi")
        bucket_matches_df = bucketed.rows.join(
            bucketed.align(keys), list(bucketed.key), "left_semi"
        )
        base_df, *delta_dfs = (
            self.spark.read.schema(df.schema).parquet(commit.path)
            for commit in (base, *deltas)
        )
        remaining_df = reduce(
            DataFrame.union,
            delta_dfs,
            base_df.where(f"NOT ({_key_not_null_predicate(bucketed.key)})"),
        )
        return join_lookup(remaining_df, keys, keys.columns, "left_semi").unionByName(
            bucket_matches_df
        )

    def _overlay(
        self, bucketed: BucketedTable, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Return the latest row for each key by merging the changes into the base, bucket by bucket.

        A join can reuse the bucketing only if it covers the full join key. A window can also reuse bucketing on
        part of the key, which a union preserves. Equi-joins never match nulls, so when joining, base rows with
        null keys are deduplicated together with the changes.
        """
        if len(bucketed.key) < len(self.key):
            repartitioned_df = self._latest(changes_df).repartition(
                bucketed.buckets, *bucketed.key
            )
            return self._latest(bucketed.rows.union(repartitioned_df))
        key_not_null = _key_not_null_predicate(self.key)
        old_df = bucketed.rows.where(key_not_null).alias("old")
        new_df = bucketed.align(
            self._latest(changes_df.union(base_df.where(f"NOT ({key_not_null})")))
        ).alias("new")
        same_key = " AND ".join(
            f"old.{quoted(name)} = new.{quoted(name)}" for name in self.key
        )
        order_by = [*map(quoted, self.version), MERGE_NUMBER]
        is_newer = " > ".join(
            f"struct({', '.join(f'{side}.{name}' for name in order_by)})"
            for side in ("new", "old")
        )
        unchanged_df = old_df.join(
            new_df, F.expr(f"{same_key} AND {is_newer}"), "left_anti"
        )
        return unchanged_df.union(
            new_df.join(old_df, F.expr(f"{same_key} AND NOT {is_newer}"), "left_anti")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, [*self.version, MERGE_NUMBER])


def _key_not_null_predicate(key_columns: Sequence[str]) -> str:
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_columns)


def _build_range_predicate(keys: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate covering every value of column ``name``. ``keys`` must be small."""
    values = keys.select(name).toArrow()[name]
    sorted_keys = sorted(values.drop_null().unique().to_pylist())
    ranges = (
        F.col(name).between(chunk[0], chunk[-1])
        for chunk in batched(sorted_keys, len(sorted_keys) // MAX_PUSHDOWN_RANGES + 1)
    )
    return reduce(
        or_, ranges, F.col(name).isNull() if values.null_count else F.lit(False)
    )


def _commits_since_compaction(commits: list[Commit]) -> list[Commit]:
    start = max(
        (i for i, commit in enumerate(commits) if commit.label == COMPACTED), default=0
    )
    return commits[start:]
