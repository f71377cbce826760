"""Tests for conversation repair. All turns, including the malformed ones, are synthetic."""

from hashlib import sha256
from itertools import product
from random import Random

import pytest

from rentyield.llm.conversation_repair import (
    build_edit_log,
    plan_repairs,
    build_repair_report,
    apply_repairs,
)
from rentyield.llm.edit_weights import (
    OPENING,
    EditCosts,
    best_path,
    shortest_path_weights,
    build_steps_by_shape,
)
from rentyield.operators import lookup
from tests.llm.repair_by_search import (
    find_min_cost_repair,
    group_conversations,
    find_faults,
    expected_report_row,
)
from tests.llm.support import LONG_TEXT, make_corpus
from tests.support import assert_same_rows, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# The second configuration favors insertions, and the third produces many ties.
COSTS = [
    EditCosts(),
    EditCosts(rerole=3, delete=4, insert=1, truncated=1),
    EditCosts(1, 1, 1, 0),
]


def _random_rows(rng, conv_id, count):
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "tool", "unknown", "User", "", None]
    )
    endings = [".", ".", ".", "!", "?\n\v", "", ".\xa0"]
    for turn in range(count):
        text = rng.choice(
            [None, " \t\f", "Same.", *[f"Turn {turn}{rng.choice(endings)}"] * 9]
        )
        yield conv_id, rng.choice([None, turn + 1, *[2 * turn] * 12]), rng.choice(
            roles
        ), text


@pytest.mark.parametrize("costs", COSTS)
def test_best_path_matches_reference_for_all_short_shapes(costs):
    steps = build_steps_by_shape(costs)
    for shape in (
        shape for length in range(5) for shape in product("suaoUAx", repeat=length)
    ):
        turns = [
            (c.lower(), "" if c == "x" else f"{i}" + "." * c.islower())
            for i, c in enumerate(shape)
        ]
        path = best_path([steps[c] for c in (*shape, "$")], OPENING, OPENING)
        actual = sum(edge.cost for edge in path), "".join(edge.letters for edge in path)
        assert actual == find_min_cost_repair(turns, costs)[:2], shape


def test_path_weight_encodes_cost_and_edits():
    steps = build_steps_by_shape(EditCosts())
    assert (
        shortest_path_weights([steps[c] for c in "uux$"], OPENING)[OPENING]
        == 0x3_30_40_10_00
    )


def test_repair_report_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Good day."),
        (1, 5, "user", "And one more"),
        (1, 6, "assistant", "\n"),
    ]
    report = build_repair_report(
        plan_repairs(make_corpus(spark, rows, TURNS_SCHEMA)),
        expected=spark.range(1, 3).toDF("conv_id"),
    )
    digest = sha256(b"system:Be brief.\nuser:Hello?\nassistant:Good day.").hexdigest()
    assert_same_rows(
        report,
        [
            (1, 2, 1, 1, 1, 3, 7, "KKDRDD", digest),
            (2, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()),
        ],
    )


@pytest.mark.parametrize(
    ("costs", "block_turns"), [(COSTS[0], 256), (COSTS[1], 4), (COSTS[2], 7)]
)
def test_repair_is_globally_optimal_for_any_block_size(
    spark, monkeypatch, costs, block_turns
):
    if block_turns == 7:
        monkeypatch.setattr(lookup, "MAX_ROWS_PER_KEY", 20)
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    rng = Random(block_turns)
    rows = [
        row
        for conv_id in range(60)
        for row in _random_rows(rng, conv_id, rng.randint(1, 12))
    ]
    rows += [*_random_rows(rng, None, 280), *[(None, 9, "user", "Again.")] * 40]
    rows += [
        (70, 0, "user", f"{LONG_TEXT}."),
        (70, 1, "user", "Yes."),
        *[(71, 0, "user", "")] * 9,
    ]
    plan = plan_repairs(make_corpus(spark, rows, TURNS_SCHEMA), costs, block_turns)
    conversations = group_conversations(rows)
    assert_same_rows(
        build_repair_report(plan),
        [
            expected_report_row(*conversation, costs)
            for conversation in conversations.items()
        ],
    )

    repaired = {conv_id: [] for conv_id in conversations}
    for turn in sorted(
        collect_records(apply_repairs(plan)), key=lambda turn: turn["place"]
    ):
        repaired[turn["conv_id"]].append((turn["role"], turn["text"]))
    for conv_id, conv_rows in conversations.items():
        assert (
            repaired[conv_id]
            == find_min_cost_repair([row[1:] for row in conv_rows], costs)[2]
        )


def test_edit_log_covers_every_row_and_matches_audit(spark):
    rng, costs = Random(9), COSTS[1]
    rows = [
        row
        for conv_id in (None, *range(40))
        for row in _random_rows(rng, conv_id, rng.randint(1, 16))
    ]
    conversations = group_conversations(rows)
    entries_by_conv = {}
    log = collect_records(
        build_edit_log(
            plan_repairs(make_corpus(spark, rows, TURNS_SCHEMA), costs, block_turns=4)
        )
    )
    for entry in sorted(log, key=lambda entry: entry["position"]):
        entries_by_conv.setdefault(entry["conv_id"], []).append(entry)
    assert entries_by_conv.keys() == conversations.keys() and any(
        entry["role"] is None for entry in log
    )
    for conv_id, conv_rows in conversations.items():
        entries, turns = entries_by_conv[conv_id], [row[1:] for row in conv_rows]
        originals = [
            tuple(entry.values())[1:6] for entry in entries if entry["role"] is not None
        ]
        assert originals == [
            (i, *conv_rows[i], fault) for i, fault in enumerate(find_faults(turns))
        ]
        actual = sum(entry["cost"] for entry in entries), "".join(
            entry["edits"] for entry in entries
        )
        assert actual == find_min_cost_repair(turns, costs)[:2]


def test_empty_input_returns_no_rows_and_zero_cost_is_rejected(spark):
    plan = plan_repairs(make_corpus(spark, [], TURNS_SCHEMA))
    assert (
        build_repair_report(plan).isEmpty()
        and apply_repairs(plan).isEmpty()
        and build_edit_log(plan).isEmpty()
    )
    with pytest.raises(ValueError, match="never free"):
        EditCosts(insert=0)
