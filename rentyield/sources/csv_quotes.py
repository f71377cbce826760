"""Vectorized quote parsing on the bytes of a batch of CSV lines, with no Python loop over lines or fields.

An even-length run of quotes leaves the quote state unchanged: it is literal text or an empty quoted field. An odd run
at the start of a field *toggles* the state. Anywhere else it *resets* the state to unquoted, since it either closes a
quoted field or is a literal in an unquoted one. The state at any byte is the parity of the toggles since the last reset.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

QUOTE, COMMA, CR, LF = b'",\r\n'


class QuotedText(NamedTuple):
    """LF-terminated strings in a single ``content`` byte array, with their boundary offsets in ``limits``.

    ``runs`` holds the start offsets of the odd-length quote runs, and ``forces`` flags those that reset the state.
    """

    content: np.ndarray
    limits: np.ndarray
    runs: np.ndarray
    forces: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Index the quotes in one or more non-null strings, which need not be valid UTF-8."""
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        _, offsets, data = pc.binary_join_element_wise(
            strings.cast(pa.large_binary()), empty, line_feed
        ).buffers()
        boundaries = np.frombuffer(offsets, np.int64, len(strings) + 1)
        content = np.frombuffer(data, np.uint8, boundaries[-1])
        quote_offsets = np.flatnonzero(content == QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        return cls(
            content, boundaries, odd_runs, ~np.isin(content[odd_runs - 1], (COMMA, LF))
        )

    def states(self, initial_states: np.ndarray) -> np.ndarray:
        """Return whether each boundary is inside quotes, with one row per assumed initial state."""
        runs_before = np.searchsorted(self.runs, self.limits)
        last_reset = np.maximum.accumulate(
            np.r_[0, self.forces * np.arange(1, len(self.runs) + 1)]
        )[runs_before]
        return ((runs_before - last_reset) % 2 == 1) ^ (
            initial_states[:, None] & (last_reset == 0)
        )

    def joined(self, selected_boundaries: np.ndarray) -> Self:
        """Merge the strings between consecutive selected boundaries, preserving their line breaks."""
        return self._replace(limits=self.limits[selected_boundaries])

    def ends_in_cr(self) -> np.ndarray:
        """Return whether each string ends in a carriage return."""
        return self.content[self.limits[1:] - 2] == CR

    def is_blank(self) -> np.ndarray:
        """Return whether each string is empty, ignoring a trailing carriage return."""
        return np.diff(self.limits) - self.ends_in_cr() == 1

    def cells(self) -> pa.ListArray:
        """Split each string into fields, dropping a trailing CR and unquoting fields enclosed in quotes."""
        line_ends = self.limits[1:] - 1
        has_cr = self.ends_in_cr()
        is_delimiter = self.content == COMMA
        is_delimiter[line_ends] = True
        ends = np.flatnonzero(is_delimiter)
        delimiters_per_span = np.diff(
            np.searchsorted(ends, self._quoted_spans()), prepend=0, append=len(ends)
        )
        ends = ends[
            np.repeat(np.arange(len(delimiters_per_span)) % 2 == 0, delimiters_per_span)
        ]

        row_offsets = np.searchsorted(ends, self.limits)
        starts = np.r_[0, ends[:-1] + 1]
        lengths = ends - starts
        lengths[row_offsets[1:] - 1] -= has_cr
        field_offsets = pa.array(np.r_[0, lengths.cumsum()], pa.int32()).buffers()[1]
        content = pa.py_buffer(
            np.delete(self.content, np.r_[ends, line_ends[has_cr] - 1])
        )
        fields = pa.Array.from_buffers(
            pa.binary(), len(ends), [None, field_offsets, content]
        )

        is_quoted = (
            (self.content[starts] == QUOTE)
            & (self.content[starts + lengths - 1] == QUOTE)
            & (lengths > 1)
        )
        unquoted = pc.replace_substring(
            pc.binary_slice(fields.filter(is_quoted), 1, -1), '""', '"'
        )
        return pa.ListArray.from_arrays(
            row_offsets,
            pc.replace_with_mask(fields, is_quoted, unquoted).view(pa.string()),
        )

    def as_written(self, mask: np.ndarray) -> pa.StringArray:
        """Return the raw strings selected by ``mask`` that contain a quote, since parsing them is lossy; else null."""
        buffers = [None, pa.py_buffer(self.limits), pa.py_buffer(self.content)]
        strings = pa.Array.from_buffers(pa.large_binary(), len(mask), buffers)
        selected = strings.take(pa.array(np.arange(len(mask)), mask=~mask)).cast(
            pa.binary()
        )
        return pc.if_else(
            pc.match_substring(selected, '"'), pc.binary_slice(selected, 0, -1), None
        ).view(pa.string())

    def _quoted_spans(self) -> np.ndarray:
        """Return alternating offsets of opening and closing quotes.

        Assumes every string starts outside quotes. An unclosed quote is treated as a literal.
        """
        run_indices = np.arange(len(self.runs))
        is_first = (
            np.diff(np.searchsorted(self.limits, self.runs, "right"), prepend=0) > 0
        )
        toggle_start = np.maximum.accumulate(
            np.where(self.forces, run_indices + 1, run_indices * is_first)
        )
        opening_runs = np.flatnonzero(
            ((run_indices - toggle_start) % 2 == 0)[:-1] & ~is_first[1:]
        )
        return self.runs[np.column_stack([opening_runs, opening_runs + 1]).ravel()]
