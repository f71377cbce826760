"""Mixture-controlled sequence packing by deficit round-robin (Shreedhar and Varghese, 1996).

Each source is a *queue* of token ids. A *round* visits the queues in turn: each visit adds the queue's *quantum*
(its share of one window) to its *deficit* and emits as many whole tokens as the deficit covers. The output is
a single stream, split into windows. Fractional tokens and the remainder of a visit that crosses a window
boundary carry over to the next window, so every window has the target mix and only the last needs padding.
An exhausted queue drops out of the rotation, and the others keep their relative proportions.

The deficits at the start of a round can be computed from the round number alone. Each task can therefore derive
the scheduler state at its own offset and position its documents in place, without waiting for earlier tasks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rentyield.functions.expressions import column_map, aliased_columns, number
from rentyield.llm.corpus import DOC_ID, TEXT
from rentyield.llm.token_ids import IdEncoder
from rentyield.llm.words import (
    as_strings,
    counts_to_offsets,
    pieces,
    concat_ranges,
    runs,
)
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.sources.workspace import materialize

WINDOW = 2048
# Fixed-point scale for quanta and deficits, so that all tasks round identically.
PARTS_PER_TOKEN = 2**20
# Approximate number of tokens a task processes at a time.
BATCH_TOKENS = 2**19
PIECE_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, source string, run int, lane int, lane_start long, doc_tokens long, ids binary"
PIECE_SCHEMA = """doc_id long, source string, doc_tokens long, start long, length long,
    sequence_id long, offset long, ids binary"""


class RoundRobinSchedule(NamedTuple):
    """Deficit round-robin schedule: per-queue ``quanta`` (fixed-point) and initial token counts (``backlogs``)."""

    quanta: np.ndarray
    backlogs: np.ndarray

    def carried(self, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens already sent and the deficit carried over, per queue, at the start of each round."""
        whole, fraction = np.divmod(self.quanta, PARTS_PER_TOKEN)
        extra_tokens, deficits = np.divmod(rounds[:, None] * fraction, PARTS_PER_TOKEN)
        return (
            np.minimum(rounds[:, None] * whole + extra_tokens, self.backlogs),
            deficits,
        )

    def visit(
        self, rounds: np.ndarray, queues: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each visit's start and exclusive end offsets in its queue, and its start position in the stream."""
        unique_rounds, round_idx = np.unique(rounds, return_inverse=True)
        sent, deficits = self.carried(unique_rounds)
        served = np.minimum(
            (deficits + self.quanta) // PARTS_PER_TOKEN, self.backlogs - sent
        )
        positions = sent.sum(axis=1, keepdims=True) + served.cumsum(axis=1) - served
        return (
            sent[round_idx, queues],
            (sent + served)[round_idx, queues],
            positions[round_idx, queues],
        )

    def round_of(self, token_offsets: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue offset is sent."""
        quanta = self.quanta[queues]
        quotient, remainder = np.divmod(token_offsets + 1, quanta)
        return quotient * PARTS_PER_TOKEN + (remainder * PARTS_PER_TOKEN - 1) // quanta


def pack_documents(
    docs: DataFrame,
    encoder: IdEncoder,
    eos_id: int,
    window: int = WINDOW,
    weights: DataFrame | None = None,
    least_quantum: int = 8,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``, ``source``) and pack them into mixed-source sequences, one row per piece.

    A document has ``doc_tokens`` tokens, including a trailing ``eos_id``, and each belongs to exactly one piece.
    A piece holds ``length`` tokens from ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers, and
    is placed at ``offset`` in sequence ``sequence_id``. Every sequence but the last has exactly ``window`` tokens.

    Args:
        weights: ``source`` and a positive ``weight`` for every source; duplicates use the maximum. Defaults to each
            source's token count, the only mix that can be maintained until every document is packed.
        least_quantum: sources allocated fewer tokens per window share one queue, which gets at least this many.
            This limits fragmentation and bounds the number of queues regardless of the number of sources.

    Queues follow the input partition and row order; the shared queue is grouped by source within each partition.
    Use ``shuffle_within_sources`` for an order that is independent of file splits. Empty or null text encodes to just
    ``eos_id``, a null source is treated as its own source, and duplicate rows are each packed.
    """
    if (
        not 1 <= least_quantum <= window <= PARTS_PER_TOKEN
        or not 0 <= eos_id < encoder.size
    ):
        raise ValueError(
            f"1 <= least_quantum <= window <= {PARTS_PER_TOKEN} must hold, and end_id lies in the vocabulary"
        )
    encoded = materialize(_encode_documents(docs, encoder, eos_id))
    lanes = materialize(
        encoded.groupBy("run", "lane", "source").agg(
            *aliased_columns(tokens="sum(doc_tokens)")
        )
    )
    queued_lanes, schedule = _build_queues(lanes, weights, window, least_quantum)
    lane_offsets = with_running_aggregates(
        queued_lanes,
        ["queue"],
        ["run", "lane"],
        ahead=RunningAggregate("sum", "tokens"),
    )
    lanes_by_run = lane_offsets.groupBy("run").agg(
        *aliased_columns(lanes="sort_array(collect_list(struct(lane, queue, ahead)))")
    )
    with_offsets = join_lookup(encoded, lanes_by_run, ["run"], "inner").selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        "ids",
        "lanes[lane].queue AS queue",
        "lanes[lane].ahead + lane_start AS ahead",
    )
    return with_offsets.mapInArrow(
        partial(_split_batches, schedule=schedule, window=window, dtype=encoder.dtype),
        PIECE_SCHEMA,
    )


def shuffle_within_sources(docs: DataFrame, seed: int) -> DataFrame:
    """Randomize the row order within each source, so that packing depends only on the rows and the seed.

    One shuffle range-partitions the rows by source and seeded hash. Queue order does not depend on the partition
    boundaries, and skewed sources are spread across partitions. Heavily duplicated rows are too, as the input
    partition id breaks ties.
    """
    hash_expr = f"xxhash64({seed:d}L, bigint(doc_id), nvl(text, ''))"
    keyed = docs.select(
        *aliased_columns(
            source="string(source)",
            draw=hash_expr,
            task="spark_partition_id()",
            row="struct(*)",
        )
    )
    return keyed.orderBy("source", "draw", "task").select("row.*")


def summarize_source_mix(packed: DataFrame) -> DataFrame:
    """Summarize the distribution of each ``source``: its ``tokens``, ``documents``, ``pieces`` and ``last_sequence``.

    ``fewest``, ``mean`` and ``most`` are the minimum, mean and maximum tokens per sequence before ``last_sequence``,
    where the source is exhausted. Sequences without the source count as 0, and all three are null if there are no
    earlier sequences. A null source is treated as its own source.
    """
    sequence_stats = packed.groupBy("source", "sequence_id").agg(
        *aliased_columns(
            tokens="sum(length)", documents="count_if(start = 0)", pieces="count(*)"
        )
    )
    sequence_stats = materialize(sequence_stats)
    last_sequences = sequence_stats.groupBy("source").agg(
        *aliased_columns(last_sequence="max(sequence_id)")
    )
    earlier_tokens = "if(sequence_id < last_sequence, tokens, NULL)"
    aggregates = aliased_columns(
        **{name: f"sum({name})" for name in ("tokens", "documents", "pieces")},
        fewest=f"if(count({earlier_tokens}) < last_sequence, 0, min({earlier_tokens}))",
        mean=f"try_divide(nvl(sum({earlier_tokens}), 0), last_sequence)",
        most=f"if(last_sequence = 0, NULL, nvl(max({earlier_tokens}), 0))",
    )
    return (
        join_lookup(sequence_stats, last_sequences, ["source"])
        .groupBy("source", "last_sequence")
        .agg(*aggregates)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Build one training row per ``sequence_id`` with ``n_tokens``, ordered ``pieces`` and ``input_ids``.

    ``input_ids`` is padded to ``window`` unless its length is already a power of two.
    """

    def build_input_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(np.full(len(batch), window), BATCH_TOKENS):
                chunk = batch.slice(start, end - start)
                counts = chunk["n_tokens"].to_numpy()
                offsets = counts_to_offsets(
                    np.where(counts & (counts - 1), window, counts)
                )
                ids = np.full(offsets[-1], pad_id, np.int32)
                ids[concat_ranges(offsets[:-1], counts)] = np.frombuffer(
                    b"".join(chunk["ids"].to_pylist()), PIECE_ID_DTYPE
                )
                yield chunk.drop_columns("ids").append_column(
                    "input_ids", pa.ListArray.from_arrays(offsets, ids)
                )

    piece_expr = "struct(struct(offset, length, doc_id, source, start) AS piece, ids)"
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)", parts=f"sort_array(collect_list({piece_expr}))"
        )
    )
    concat_expr = "aggregate(parts.ids, X'', (so_far, more) -> so_far || more) AS ids"
    sequences = grouped.selectExpr(
        "sequence_id", "n_tokens", "parts.piece AS pieces", concat_expr
    )
    return sequences.mapInArrow(
        build_input_ids,
        f"{sequences.drop('ids').schema.toNullable().toDDL()}, input_ids array<int>",
    )


def _encode_documents(docs: DataFrame, encoder: IdEncoder, eos_id: int) -> DataFrame:
    """Tokenize each document. ``run`` is the partition id, and ``lane`` numbers each source's token stream within it."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.start()
        eos_bytes = np.array(eos_id, encoder.dtype).tobytes()
        lanes: dict[bytes | None, tuple[int, int]] = {}
        for chunk in pieces(batches):
            ids = [
                encode(text).astype(encoder.dtype).tobytes() + eos_bytes
                for text in as_strings(chunk["text"])
            ]
            counts, positions = [
                len(id_bytes) // len(eos_bytes) for id_bytes in ids
            ], []
            for source, count in zip(
                chunk["source"].cast(pa.binary()).to_pylist(), counts, strict=True
            ):
                lane, offset = lanes.get(source, (len(lanes), 0))
                lanes[source] = lane, offset + count
                positions.append((lane, offset))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "source": chunk["source"],
                    "run": np.full(len(ids), TaskContext.get().partitionId(), np.int32),
                    "lane": pa.array((lane for lane, _ in positions), pa.int32()),
                    "lane_start": [offset for _, offset in positions],
                    "doc_tokens": counts,
                    "ids": ids,
                }
            )

    return docs.selectExpr(DOC_ID, "string(source) AS source", TEXT).mapInArrow(
        encode_partition, ENCODED_SCHEMA
    )


def _build_queues(
    lanes: DataFrame, weights: DataFrame | None, window: int, least_quantum: int
) -> tuple[DataFrame, RoundRobinSchedule]:
    """Assign each lane a ``queue`` and build the schedule. Queues are sorted by source, with the shared queue last."""
    sources = lanes.groupBy("source").agg(*aliased_columns(tokens="sum(tokens)"))
    if weights is None:
        weighted = sources.withColumns(column_map(weight="double(tokens)"))
    else:
        max_weights = weights.groupBy(*aliased_columns(source="string(source)")).agg(
            *aliased_columns(weight="max(double(weight))")
        )
        weighted = join_lookup(sources, max_weights, ["source"])
    is_valid = "coalesce(weight > 0 AND weight < double('inf'), false)"
    total_weight, n_invalid = weighted.selectExpr(
        "nvl(sum(weight), 1)", f"count_if(NOT {is_valid})"
    ).first()
    if n_invalid:
        raise ValueError(
            f"every document is packed, but {n_invalid} sources have no positive, finite weight"
        )
    shares = weighted.withColumns(
        column_map(
            due=f"weight / {number(total_weight)} * {window}",
            shared=f"due < {least_quantum}",
        )
    )
    # Safe to collect: there are at most window / least_quantum queues plus the shared one.
    queues = (
        shares.groupBy("shared", *aliased_columns(source="if(shared, NULL, source)"))
        .agg(*aliased_columns(due="sum(due)", tokens="sum(tokens)"))
        .toArrow()
        .sort_by([("shared", "ascending"), ("source", "ascending")])
    )
    quanta = np.ceil(
        np.maximum(queues["due"].to_numpy(), least_quantum) * PARTS_PER_TOKEN
    ).astype(np.int64)
    queue_ids = queues.select(["source", "shared"]).append_column(
        "queue", pa.array(np.arange(len(queues)))
    )
    dedicated_queues = (
        lanes.sparkSession.createDataFrame(queue_ids).where("NOT shared").drop("shared")
    )
    queued_lanes = join_lookup(lanes, dedicated_queues, ["source"]).fillna(
        len(queues) - 1, "queue"
    )
    return queued_lanes, RoundRobinSchedule(quanta, queues["tokens"].to_numpy())


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    schedule: RoundRobinSchedule,
    window: int,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in runs(
            batch["doc_tokens"].to_numpy() + len(schedule.quanta), BATCH_TOKENS
        ):
            yield _split_into_pieces(
                batch.slice(start, end - start), schedule, window, dtype
            )


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobinSchedule, window: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents into pieces, merging visits that are contiguous in the stream and breaking at window boundaries."""
    queues, queue_offsets, counts = (
        docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    first_rounds = schedule.round_of(queue_offsets, queues)
    n_visits = schedule.round_of(queue_offsets + counts - 1, queues) - first_rounds + 1
    doc_idx = np.repeat(np.arange(len(docs)), n_visits)
    visit_starts, visit_ends, positions = schedule.visit(
        concat_ranges(first_rounds, n_visits), queues[doc_idx]
    )
    queue_starts = np.maximum(visit_starts, queue_offsets[doc_idx])
    stream_starts = positions + queue_starts - visit_starts
    stream_ends = (
        stream_starts
        + np.minimum(visit_ends, (queue_offsets + counts)[doc_idx])
        - queue_starts
    )

    breaks = (
        np.flatnonzero(
            (doc_idx[1:] != doc_idx[:-1]) | (stream_starts[1:] != stream_ends[:-1])
        )
        + 1
    )
    first_visits = np.r_[0, breaks]
    last_visits = np.r_[breaks, len(doc_idx)] - 1
    n_windows = (
        (stream_ends[last_visits] - 1) // window
        - stream_starts[first_visits] // window
        + 1
    )
    sequence_ids = concat_ranges(stream_starts[first_visits] // window, n_windows)
    first_visits = np.repeat(first_visits, n_windows)
    last_visits = np.repeat(last_visits, n_windows)
    piece_starts = np.maximum(stream_starts[first_visits], sequence_ids * window)
    lengths = (
        np.minimum(stream_ends[last_visits], (sequence_ids + 1) * window) - piece_starts
    )

    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), dtype).astype(PIECE_ID_DTYPE)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * PIECE_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    doc_metadata = docs.select(["doc_id", "source", "doc_tokens"]).take(
        doc_idx[first_visits]
    )
    return pa.record_batch(
        {name: doc_metadata[name] for name in doc_metadata.column_names}
        | {
            "start": (queue_starts - queue_offsets[doc_idx] - stream_starts)[
                first_visits
            ]
            + piece_starts,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % window,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )
