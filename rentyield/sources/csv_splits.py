"""Parse CSV records in parallel across input splits, with no limit on record length or field count.

A newline ends a record unless it is quoted, but a task that starts mid-file does not know the quote state. Each
*split* is therefore parsed speculatively for both initial states, which converge at the first closing quote. Lines that
belong together in both cases are joined locally into a *segment*, tokenized and materialized. Each split preserves,
toggles or resets the quote state, so a prefix scan over one row per split resolves its initial state and record offset.

The only text shuffled is the fragments (*parts*) of the few records that no single task could complete.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import (
    ALL_ROWS,
    PRECEDING_ROWS,
    column_map,
    aliased_columns,
    window_clause,
)
from rentyield.operators.lookup import join_lookup, pin
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.sources.csv_quotes import QuotedText
from rentyield.sources.landing import CsvFiles
from rentyield.sources.workspace import materialize

# Maximum number of lines a task processes at a time, to keep its arrays small.
CHUNK_LINES = 5000
# A gzip file is read by a single task; row groups of this size restore parallelism downstream.
ROW_GROUP_BYTES = 16 * 2**20

_SPLIT = ["uri", "split"]
# Column suffixes for a split's two possible initial states: outside quotes and inside quotes.
_ASSUMED = ("outside", "inside")
_STRETCH_SCHEMA = """uri string, split long, serial long,
    cells array<string>, has_cr boolean, is_blank boolean, written string,
    continues_outside boolean, is_open_outside boolean, records_outside long,
    continues_inside boolean, is_open_inside boolean, records_inside long"""


def scan_records(files: CsvFiles, skipped: Sequence[str] = ()) -> DataFrame:
    """Return non-empty records of files not in ``skipped``: ``uri``, ``line``, ``is_header``, ``cells``, ``width``.

    ``line`` is the 1-based record number within a file, ``cells`` the unquoted fields, and ``width`` the field count.
    Only LF terminates a record; the CR of a CRLF is stripped, and any other CR is data. If a file ends inside quotes,
    each line of its last record becomes a separate record, so an unclosed quote does not consume the rest of the file.
    """
    segments = materialize(
        _scan_segments(files, skipped), row_group_bytes=ROW_GROUP_BYTES
    )
    splits = pin(_resolve_split_states(segments))
    resolved = join_lookup(segments, splits, _SPLIT).withColumns(
        column_map(
            is_part=f"{_select_by_quote_state('continues')} OR {_select_by_quote_state('is_open')}",
            line=f"nvl(records_before, 0) + {_select_by_quote_state('records')}",
        )
    )
    # A header is always the first record. Filtering on a stored column enables Parquet predicate pushdown.
    complete_records = resolved.where("NOT (is_part OR is_blank)").selectExpr(
        "uri", "line", "records_outside = 1 AND line = 1 AS is_header", "cells", "width"
    )
    if splits.where("has_parts").isEmpty():
        return complete_records
    maybe_quoted = " OR ".join(
        f"continues_{suffix} OR is_open_{suffix}" for suffix in _ASSUMED
    )
    parts = resolved.where(f"({maybe_quoted}) AND is_part")
    return complete_records.union(
        materialize(
            _assemble_records(
                parts, any_unclosed=not splits.where("unclosed > 0").isEmpty()
            )
        )
    )


def _select_by_quote_state(column: str) -> str:
    return f"if(starts_inside, {column}_inside, {column}_outside)"


def _scan_segments(files: CsvFiles, skipped: Sequence[str]) -> DataFrame:
    """Return segments: runs of lines that belong to one record regardless of the split's initial quote state.

    For each initial state, a segment stores whether it ``continues`` a record, whether the record ``is_open`` at its
    end, and the split's running count of ``records``. Potential record fragments also keep their raw text in ``written``.
    """
    raw_lines = files.listing.sparkSession.read.options(**files.options).text(
        files.locations, lineSep="\n"
    )
    filtered_lines = raw_lines.select("*", "_metadata").where(
        ~F.col("_metadata.file_path").isin(list(skipped))
    )
    lines = filtered_lines.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        "value AS text",
    )
    segments = lines.mapInArrow(
        partial(_scan_splits, chunk_lines=CHUNK_LINES), _STRETCH_SCHEMA
    )
    return segments.withColumns(column_map(width="size(cells)"))


def _scan_splits(
    batches: Iterator[pa.RecordBatch], chunk_lines: int
) -> Iterator[pa.RecordBatch]:
    by_split = groupby(
        _chunk_by_split(batches, chunk_lines),
        lambda chunk: [chunk[name][0].as_py() for name in _SPLIT],
    )
    for (_, split_offset), chunks in by_split:
        in_quotes = np.array([False, split_offset > 0])
        record_counts = np.zeros((len(_ASSUMED), 1), np.int64)
        for chunk in chunks:
            lines = QuotedText.of(chunk["text"])
            states = lines.states(in_quotes)
            boundaries = np.flatnonzero(np.r_[True, ~states[:, 1:-1].all(axis=0), True])
            segments, states, in_quotes = (
                lines.joined(boundaries),
                states[:, boundaries],
                states[:, -1],
            )
            record_counts = record_counts[:, -1:] + np.cumsum(
                ~states[:, :-1] & ~segments.is_blank(), axis=1
            )

            columns = {
                name: chunk[name].take(boundaries[:-1]) for name in (*_SPLIT, "serial")
            }
            columns |= {
                "cells": segments.cells(),
                "has_cr": segments.ends_in_cr(),
                "is_blank": segments.is_blank(),
            }
            columns["written"] = segments.as_written(
                (states[:, :-1] | states[:, 1:]).any(axis=0)
            )
            for suffix, is_quoted, counts in zip(
                _ASSUMED, states, record_counts, strict=True
            ):
                columns |= {
                    f"continues_{suffix}": is_quoted[:-1],
                    f"is_open_{suffix}": is_quoted[1:],
                    f"records_{suffix}": counts,
                }
            yield pa.record_batch(columns)


def _chunk_by_split(
    batches: Iterator[pa.RecordBatch], chunk_lines: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of at most ``chunk_lines`` lines that never cross a split boundary."""
    for batch in batches:
        split_keys = np.stack(
            [
                batch["uri"].dictionary_encode().indices.to_numpy(),
                batch["split"].to_numpy(),
            ]
        )
        starts = np.flatnonzero(
            np.diff(split_keys, prepend=-1).any(axis=0)
            | (np.arange(len(batch)) % chunk_lines == 0)
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )


def _resolve_split_states(segments: DataFrame) -> DataFrame:
    """Compute ``starts_inside`` and ``records_before`` for each split that follows a record or ``has_parts``.

    A split's initial quote state is the state after the most recent reset, with all later toggles applied.
    ``unclosed`` is the number of a file's last record if the file ends inside quotes, and 0 otherwise.
    """
    splits = segments.groupBy(*_SPLIT).agg(
        *aliased_columns(
            ever_open="bool_or(is_open_outside)",
            **{
                f"is_open_{suffix}": f"max_by(is_open_{suffix}, serial)"
                for suffix in _ASSUMED
            },
            **{f"records_{suffix}": f"max(records_{suffix})" for suffix in _ASSUMED},
        )
    )
    preceding_window, file_window = (
        window_clause(["uri"], ["split"], frame) for frame in (PRECEDING_ROWS, ALL_ROWS)
    )
    reset_state = (
        "if(is_open_outside = is_open_inside, is_open_outside != flipped, NULL)"
    )
    record_count = _select_by_quote_state("records")
    is_open = _select_by_quote_state("is_open")
    return (
        splits.withColumns(
            column_map(
                flipped=f"count_if(is_open_outside AND NOT is_open_inside) {preceding_window} % 2 = 1"
            )
        )
        .withColumns(
            column_map(
                starts_inside=f"nvl(last({reset_state}, true) {preceding_window}, false) != flipped"
            )
        )
        .selectExpr(
            *_SPLIT,
            "starts_inside",
            "starts_inside OR ever_open AS has_parts",
            f"sum({record_count}) {preceding_window} AS records_before",
            f"if(last({is_open}) {file_window}, sum({record_count}) {file_window}, 0) AS unclosed",
        )
        .where("records_before > 0 OR has_parts")
    )


def _assemble_records(parts: DataFrame, any_unclosed: bool) -> DataFrame:
    """Reassemble records from fragments. Lines of an unclosed record are numbered separately, never concatenated."""

    @F.arrow_udf("array<string>")
    def parse_cells(records: pa.Array) -> pa.Array:
        return QuotedText.of(records).cells()

    parts = parts.withColumns(
        column_map(text=r"nvl(written, array_join(cells, ',') || if(has_cr, '\r', ''))")
    )
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(split, serial, text))).text, '\n')"
    )
    records = (
        parts.where("line != unclosed")
        .groupBy("uri", "line")
        .agg(*aliased_columns(text=concat_expr))
    )
    if any_unclosed:
        explode_expr = r"posexplode(split(text, '\n')) AS (place, text)"
        lines = parts.where("line = unclosed").selectExpr(
            *_SPLIT, "serial", "line", explode_expr
        )
        lines = materialize(lines.where(r"text NOT IN ('', '\r')"))
        numbered = with_running_aggregates(
            lines,
            ["uri"],
            ["split", "serial", "place"],
            before=RunningAggregate("sum", "1"),
        )
        records = records.union(numbered.selectExpr("uri", "line + before", "text"))
    parsed = records.select(
        "uri",
        "line",
        *aliased_columns(is_header="line = 1"),
        parse_cells("text").alias("cells"),
    )
    return parsed.withColumns(column_map(width="size(cells)"))
