"""Detect structural faults in conversations and repair them with minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Roles are matched
by their first letter. Spark SQL orders the turns, detects faults and splits each conversation into *blocks*.
Python receives only a block's shape (one character per turn) and selects its edits (see ``edit_weights``).

Most conversations fit in one block. For longer ones, each block is collapsed into a single step, the steps are
tree-reduced in groups, and the states on the shortest path are propagated back down. No task holds more than one
block or group, and the repair is still optimal for the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentyield.functions.expressions import column_map, aliased_columns
from rentyield.llm import edit_weights as weights
from rentyield.llm.corpus import null_safe_join
from rentyield.llm.edit_weights import (
    AFTER_USER,
    DOOMED,
    END,
    OPENING,
    OTHER_ROLE,
    EditCosts,
)
from rentyield.operators.lookup import join_lookup
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates
from rentyield.sources.workspace import materialize

BLOCK_TURNS = 256
FAULTS = ("blank", "duplicate", "truncated")
_WHITESPACE = r"' \t\n\u000B\u000C\r'"
_EDIT_TYPE = pa.struct(
    {"letters": pa.string(), "cost": pa.int64(), "state": pa.int32()}
)
_STATES_TYPE = pa.struct({"entry": pa.int32(), "exit": pa.int32()})


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Plan the edits for ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), as input to the functions below.

    Each turn gets the first fault that applies: *blank* if its text is only ASCII whitespace, *duplicate* if the
    same role and text occurred earlier, or *truncated* if it does not end in ``.``, ``!`` or ``?``.
    A turn is kept (K), relabeled as user or assistant (R) or deleted (D), and empty turns can be inserted (I).
    Blank and duplicate turns are always deleted. Cost ties go to the repair whose edit letters sort first.

    Rows are ordered by ``turn`` (nulls first), then by role and text; a repeated row is a duplicate. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if block_turns < 2:
        raise ValueError("a block has at least two turns")
    blocks = materialize(_group_into_blocks(_detect_faults(turns), block_turns))
    last_blocks = (
        blocks.where("block > 0")
        .groupBy("conv_id")
        .agg(*aliased_columns(last_block="max(block)"))
    )
    shaped_blocks = join_lookup(blocks, last_blocks, ["conv_id"]).fillna(
        0, "last_block"
    )
    shaped_blocks = shaped_blocks.withColumns(
        column_map(shape=f"if(block = last_block, shape || '{END}', shape)")
    )
    block_steps = shaped_blocks.where("last_block > 0").select(
        "conv_id", "block", _block_transitions(costs).alias("step")
    )
    blocks_with_states = join_lookup(
        shaped_blocks,
        _find_best_path(materialize(block_steps), block_turns),
        ["conv_id", "block"],
    )
    return (
        blocks_with_states.fillna(OPENING, ["entry", "exit"])
        .withColumn("edits", _decode_edits(costs))
        .drop("shape", "entry", "exit")
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, an increasing ``place``, ``role``, ``text`` and the ``edit`` applied.

    ``turn`` is the original turn number, or null for an inserted turn.
    """
    return plan.selectExpr("conv_id", f"inline({_repaired()})")


def build_edit_log(plan: DataFrame) -> DataFrame:
    """Return the 0-based ``position``, ``fault``, ``edits`` and ``cost`` of every row, including deleted rows.

    ``edits`` starts with I when a turn is inserted before the row. Turns appended to a conversation are logged in one
    extra row with null ``turn``, ``role`` and ``text``. Concatenating the edits by position gives the audit string.
    That aggregation is not done here, so the log stays distributed however long a conversation is.
    """
    step_expr = """named_struct('position', turns[0].position + at, 'original', get(turns, at),
                           'edits', edit.letters, 'cost', edit.cost)"""
    steps = plan.selectExpr(
        "conv_id", f"inline(transform(edits, (edit, at) -> {step_expr}))"
    ).where("edits != ''")
    original_cols = (f"original.{name}" for name in ("turn", "role", "text", "fault"))
    return steps.select("conv_id", "position", *original_cols, "edits", "cost")


def build_repair_report(
    plan: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one summary row per conversation, plus a zero-filled row for any other ``conv_id`` in ``expected``.

    Counts the ``gaps`` in the turn numbers, the turns with each fault, and the ``illegal`` adjacent pairs, whose role
    initials are not su, ua or au. ``cost`` and ``audit`` summarize the edits, and ``repaired_sha256`` hashes the
    repaired turns as ``role:text`` lines. SHA-256 is sequential, so one task streams a long conversation's blocks.
    """
    lines_expr = f"transform({_repaired()}, line -> concat(line.role, ':', line.text))"
    metric_exprs = {
        fault: f"size(filter(turns, turn -> turn.fault <=> '{fault}'))"
        for fault in FAULTS
    }
    metric_exprs |= {
        "illegal": "illegal",
        "cost": "aggregate(edits.cost, 0L, (total, cost) -> total + cost)",
    }
    transcripts = plan.selectExpr(
        "*", rf"explode(array(array_join({lines_expr}, '\n'))) AS transcript"
    )
    blocks = materialize(
        transcripts.select(
            "conv_id",
            "block",
            "gaps",
            *aliased_columns(**metric_exprs, audit="array_join(edits.letters, '')"),
            *aliased_columns(digest="if(last_block = 0, sha2(transcript, 256), NULL)"),
            *aliased_columns(transcript="if(last_block = 0, NULL, binary(transcript))"),
        )
    )
    sum_exprs = {name: f"sum({name})" for name in ("gaps", *metric_exprs)}
    audit_expr = "array_join(sort_array(collect_list(struct(block, audit))).audit, '')"
    partial_results = blocks.drop("transcript").unionByName(
        _hash_multi_block_conversations(blocks), allowMissingColumns=True
    )
    if expected is not None:
        partial_results = partial_results.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    return (
        partial_results.groupBy("conv_id")
        .agg(
            *aliased_columns(
                **sum_exprs,
                audit=audit_expr,
                repaired_sha256="nvl(max(digest), sha2('', 256))",
            )
        )
        .fillna(0, list(sum_exprs))
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``fault``, count of turn numbers ``skipped`` before it, and ``illegal`` flag."""
    # The source partition id breaks ties between identical rows, so a large run of duplicates can be sliced too.
    normalized_turns = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
        "spark_partition_id() AS task",
    )
    ordered_turns = with_running_aggregates(
        normalized_turns,
        by=["conv_id"],
        order=["turn", "role", "text", "task"],
        position=RunningAggregate("sum", "1"),
        last_turn=RunningAggregate("last", "turn"),
        last_initial=RunningAggregate("last", "left(role, 1)"),
    )
    hashed_turns = ordered_turns.withColumns(column_map(said="unhex(sha2(text, 256))"))
    last_char = f"right(btrim(text, {_WHITESPACE}), 1)"
    return with_running_aggregates(
        hashed_turns,
        ["conv_id", "role", "said"],
        ["position"],
        repeats=RunningAggregate("sum", "1"),
    ).withColumns(
        column_map(
            fault=f"""CASE WHEN {last_char} = '' THEN 'blank' WHEN repeats > 0 THEN 'duplicate'
                           WHEN {last_char} NOT IN ('.', '!', '?') THEN 'truncated' END""",
            skipped="greatest(try_subtract(turn, last_turn) - 1, 0)",
            illegal="nvl(last_initial || left(role, 1) NOT IN ('su', 'ua', 'au'), false)",
        )
    )


def _group_into_blocks(flagged_turns: DataFrame, block_turns: int) -> DataFrame:
    role_initial = (
        f"if(left(turn.role, 1) IN ('s', 'u', 'a'), left(turn.role, 1), '{OTHER_ROLE}')"
    )
    shape_char = f"""CASE WHEN turn.fault IS NULL THEN {role_initial} WHEN turn.fault = 'truncated' THEN upper({role_initial})
                         ELSE '{DOOMED}' END"""
    sorted_turns_expr = (
        "sort_array(collect_list(struct(position, turn, role, text, fault)))"
    )
    return (
        flagged_turns.groupBy(
            "conv_id", *aliased_columns(block=f"position DIV {block_turns:d}")
        )
        .agg(
            *aliased_columns(
                turns=sorted_turns_expr,
                gaps="sum(skipped)",
                illegal="count_if(illegal)",
            )
        )
        .selectExpr(
            "*", f"array_join(transform(turns, turn -> {shape_char}), '') AS shape"
        )
    )


def _block_transitions(costs: EditCosts) -> Column:
    steps_by_shape = weights.build_steps_by_shape(costs)

    @F.arrow_udf("array<long>")
    def compute_block_steps(shapes: pa.Array) -> pa.Array:
        steps = (
            weights.as_one_step([steps_by_shape[char] for char in shape])
            for shape in shapes.to_pylist()
        )
        return pa.array(map(weights.flatten, steps), pa.list_(pa.int64()))

    return compute_block_steps("shape")


def _find_best_path(block_steps: DataFrame, fan_in: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of each ``block`` on the shortest path, given one ``step`` per block."""

    def deserialize_steps(groups: pa.Array) -> Iterator[list[weights.Step]]:
        return ([weights.unflatten(step) for step in group.as_py()] for group in groups)

    @F.arrow_udf("array<long>")
    def merge_steps(groups: pa.Array) -> pa.Array:
        return pa.array(
            map(weights.flatten, map(weights.as_one_step, deserialize_steps(groups))),
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("array<struct<entry: int, exit: int>>")
    def resolve_states(
        groups: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        paths = map(
            weights.best_path,
            deserialize_steps(groups),
            entries.to_pylist(),
            exits.to_pylist(),
        )
        return pa.array(
            ([edge[:2] for edge in path] for path in paths), pa.list_(_STATES_TYPE)
        )

    if block_steps.where("block > 0").isEmpty():
        return block_steps.selectExpr(
            "conv_id", "block", f"{OPENING} AS entry", f"{OPENING} AS exit"
        )
    group_members = block_steps.selectExpr(
        "conv_id", f"block DIV {fan_in} AS block", "struct(block, step) AS part"
    )
    groups = group_members.groupBy("conv_id", "block").agg(
        *aliased_columns(steps="sort_array(collect_list(part)).step")
    )
    groups = materialize(groups.withColumn("step", merge_steps("steps")))
    groups_with_states = null_safe_join(
        groups, _find_best_path(groups.drop("steps"), fan_in), ["conv_id", "block"]
    )
    member_states = groups_with_states.select(
        "conv_id",
        "block",
        F.posexplode(resolve_states("steps", "entry", "exit")).alias("at", "states"),
    )
    return member_states.selectExpr(
        "conv_id", f"block * {fan_in} + at AS block", "states.*"
    )


def _decode_edits(costs: EditCosts) -> Column:
    """Return the edit ``letters``, ``cost`` and starting ``state`` for each step of a block."""
    steps_by_shape = weights.build_steps_by_shape(costs)

    @F.arrow_udf("array<struct<letters: string, cost: long, state: int>>")
    def compute_edits(shapes: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4096)
        def solve_block(
            shape: str, entry: int, exit_state: int
        ) -> list[tuple[str, int, int]]:
            path = weights.best_path(
                [steps_by_shape[char] for char in shape], entry, exit_state
            )
            return [(edge.letters, edge.cost, edge.source) for edge in path]

        return pa.array(
            map(
                solve_block, shapes.to_pylist(), entries.to_pylist(), exits.to_pylist()
            ),
            pa.list_(_EDIT_TYPE),
        )

    return compute_edits("shape", "entry", "exit")


def _repaired() -> str:
    """Build the SQL expression for a block's repaired turns. The end of a conversation is a step with no turn."""
    edit_letter = "substr(edit.letters, n + 1, 1)"
    original_turn = "get(turns, at)"
    expected_role = f"if((edit.state = {AFTER_USER}) = (n = 0), 'assistant', 'user')"
    turn_expr = f"""named_struct(
        'place', 2 * (turns[0].position + at) + n,
        'turn', if({edit_letter} = 'I', NULL, {original_turn}.turn),
        'role', if({edit_letter} = 'K', {original_turn}.role, {expected_role}),
        'text', if({edit_letter} = 'I', '', {original_turn}.text),
        'edit', {edit_letter})"""
    step_turns_expr = f"transform(filter(array(0, 1), n -> {edit_letter} NOT IN ('', 'D')), n -> {turn_expr})"
    return f"flatten(transform(edits, (edit, at) -> {step_turns_expr}))"


def _hash_multi_block_conversations(blocks: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each multi-block conversation that is non-empty after repair."""

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["conv_id"], batch["transcript"], strict=True) for batch in batches
        )
        for conv_id, conv_blocks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, transcript) in enumerate(conv_blocks):
                hasher.update(b"\n" * (i > 0) + transcript.as_py())
            yield pa.record_batch(
                {"conv_id": pa.repeat(conv_id, 1), "digest": [hasher.hexdigest()]}
            )

    sorted_blocks = (
        blocks.where("length(transcript) > 0")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    return sorted_blocks.select("conv_id", "transcript").mapInArrow(
        hash_transcripts, blocks.select("conv_id", "digest").schema
    )
