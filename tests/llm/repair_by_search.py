"""Reference implementation of conversation repair that searches edit strings, used to verify the weighted graph."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

from rentyield.llm.edit_weights import EditCosts

SOUND = re.compile("(s?(ua)+)?")
PROMISING = re.compile("s?(ua)*u?")


def find_faults(turns):
    """Return the first fault found in each ``(role, text)`` turn, or ``None`` for a valid turn."""
    last_chars = [text.rstrip(" \t\n\v\f\r")[-1:] for _, text in turns]
    return [
        (
            "blank"
            if not char
            else (
                "duplicate"
                if turns[i] in turns[:i]
                else "truncated" if char not in ".!?" else None
            )
        )
        for i, char in enumerate(last_chars)
    ]


def find_min_cost_repair(turns, costs=EditCosts()):
    """Return ``(cost, audit, repaired turns)`` using uniform-cost search, breaking ties by edit string."""
    faults = find_faults(turns)
    heap = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, pos, repaired = heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not PROMISING.fullmatch(initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, repaired
        edits = [("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append(("D", costs.delete, 1, []))
            if faults[pos] in (None, "truncated"):
                penalty = costs.truncated if faults[pos] else 0
                edits.append(("K", penalty, 1, [turns[pos]]))
                edits += [
                    ("R", costs.rerole + penalty, 1, [(role, turns[pos][1])])
                    for role in ("user", "assistant")
                ]
        for op, edit_cost, consumed, new_turns in edits:
            heappush(
                heap,
                (cost + edit_cost, audit + op, pos + consumed, repaired + new_turns),
            )


def group_conversations(rows):
    """Group rows by ``conv_id`` into sorted lists of ``(turn, role, text)``."""
    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for conv_rows in grouped.values():
        conv_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return grouped


def expected_report_row(conv_id, rows, costs=EditCosts()):
    """Return the expected repair report row for one conversation."""
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns, costs)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
