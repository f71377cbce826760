"""Test conversation repair with default limits on skewed data, where one conversation has a third of all rows."""

from hashlib import sha256
from math import inf
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rentyield.llm.jobs import conversation_faults
from rentyield.operators.lookup import MAX_ROWS_PER_KEY
from tests.support import collect_records

NUM_TURNS = MAX_ROWS_PER_KEY + 10_000
# Maps the previous role to the expected next role.
NEXT_ROLE = {None: "user", "system": "user", "user": "assistant", "assistant": "user"}


def _candidate_edits(prev_role, turn):
    """Return ``(op, cost, resulting role)`` for each edit that consumes a turn. At end of input, the only option is to stop."""
    if turn is None:
        return [("", 0, prev_role)] if prev_role in (None, "assistant") else []
    role, _, fault = turn
    edits = [("D", 2, prev_role)]
    truncation_cost = 5 * (fault == "truncated")
    if fault in (None, "truncated"):
        edits.append(("R", 1 + truncation_cost, NEXT_ROLE[prev_role]))
        if role == NEXT_ROLE[prev_role] or (prev_role, role) == (None, "system"):
            edits.append(("K", truncation_cost, role))
    return edits


def _reference_repair(turns):
    """Compute the cost-to-go in a backward pass, then follow the cheapest edits forward, breaking ties by op code."""
    steps = [*turns, None]
    cost_to_go = [dict.fromkeys(NEXT_ROLE, 0)]
    for turn in reversed(steps):
        costs = {
            prev_role: min(
                (
                    cost + cost_to_go[-1][new_role]
                    for _, cost, new_role in _candidate_edits(prev_role, turn)
                ),
                default=inf,
            )
            for prev_role in NEXT_ROLE
        }
        for prev_role in [*NEXT_ROLE] * 2:
            costs[prev_role] = min(costs[prev_role], 5 + costs[NEXT_ROLE[prev_role]])
        cost_to_go.append(costs)
    cost_to_go.reverse()
    pos, prev_role, audit, lines = 0, None, [], []
    while pos < len(steps):
        candidates = [
            (cost + cost_to_go[pos + 1][new_role], op, new_role)
            for op, cost, new_role in _candidate_edits(prev_role, steps[pos])
        ]
        _, op, prev_role = min(
            [
                *candidates,
                (5 + cost_to_go[pos][NEXT_ROLE[prev_role]], "I", NEXT_ROLE[prev_role]),
            ]
        )
        audit.append(op)
        if op not in ("", "D"):
            lines.append(f"{prev_role}:{'' if op == 'I' else steps[pos][1]}")
        pos += op != "I"
    return (
        cost_to_go[0][None],
        "".join(audit),
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repair_is_globally_optimal_for_conversation_split_across_tasks(
    spark, tmp_path
):
    # The turns are synthetic.
    rng, turns, seen = Random(0), [], set()
    for turn_idx in range(NUM_TURNS):
        role = rng.choice(["user", "assistant"] * 4 + ["system", "tool"])
        text = rng.choice(
            [f"Turn {turn_idx}."] * 6 + [f"Turn {turn_idx}", "Again!", " "]
        )
        faults = {
            "blank": text == " ",
            "duplicate": (role, text) in seen,
            "truncated": text[-1] not in ".!",
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
        seen.add((role, text))
    rows = [
        (-1, turn_idx, role, text) for turn_idx, (role, text, _) in enumerate(turns)
    ]
    rows += [
        (n // 100, n % 100, ("user", "assistant")[n % 2], f"Turn {n}.")
        for n in range(2 * NUM_TURNS)
    ]
    rng.shuffle(rows)
    table = pa.table(
        [*zip(*rows, strict=True)], names=["conv_id", "turn", "role", "text"]
    )
    pq.write_to_dataset(
        table,
        tmp_path / "conversations.parquet",
        max_rows_per_file=50_000,
        row_group_size=50_000,
    )

    report = {
        row["conv_id"]: row
        for row in collect_records(conversation_faults(spark, str(tmp_path)))
    }
    long_conv = report.pop(-1)
    assert (
        long_conv["cost"],
        long_conv["audit"],
        long_conv["repaired_sha256"],
    ) == _reference_repair(turns)
    assert all(
        long_conv[name] == sum(fault == name for *_, fault in turns) for name in faults
    )
    assert [row["audit"] for row in report.values()] == ["K" * 100] * (
        2 * NUM_TURNS // 100
    )
