r"""Format conversations as training examples that fit a token budget, using only Spark SQL.

A turn is rendered as ``<|role|>user<|text|>Hello<|end|>``. Control strings in roles and texts are escaped with
a backslash after the first character (``<\/s>``, ``[\INST]``, ``<\|end|>``), even if they already have
backslashes there. This prevents marker injection, and removing one backslash restores the original.

Prefix sums of token counts assign each turn to a bucket called a *cell*: the first spans the full budget, and
later ones reserve space for the system turn and some history. A cell's turns become a window. Assignment is
per-row arithmetic rather than a sequential scan, so a very long conversation is distributed across tasks.
"""

from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    column_map,
    aliased_columns,
    window_clause,
    text,
)
from rentyield.operators.ordered import RunningAggregate, with_running_aggregates

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>"
# Token overhead per turn: the three markers and the role.
FRAME_TOKENS = 4
# Regexes for the first character and the rest of each control string: any <|marker, <s>, </s>, [INST] and [/INST].
CONTROL_STRINGS = {"<": r"\||/?s>", r"\[": r"/?INST\]"}
# A system turn that exceeds this fraction of the budget is not repeated.
MAX_SYSTEM_SHARE = 0.75


def escape_control_strings(expr: str) -> str:
    """Build a SQL expression that escapes the control strings in ``expr``."""
    pattern = "|".join(
        rf"(?<={first})(?=\\*+(?:{rest}))" for first, rest in CONTROL_STRINGS.items()
    )
    return rf"regexp_replace({expr}, {text(pattern)}, r'\\')"


def unescape_control_strings(expr: str) -> str:
    """Build a SQL expression that reverses ``escape_control_strings``."""
    pattern = "|".join(
        rf"\\(?<={first}\\)(?=\\*+(?:{rest}))"
        for first, rest in CONTROL_STRINGS.items()
    )
    return f"regexp_replace({expr}, {text(pattern)}, '')"


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    tokens_expr: str | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns within ``budget``.

    ``tokens_expr`` is a SQL expression for a text's token count, such as a column computed with the real tokenizer.
    The default is the rendered turn's byte length, an upper bound for any byte-level tokenizer, so the budget holds.

    Every turn is new in exactly one window. Before its new turns a window repeats the latest system turn and
    up to ``history`` tokens of the turns since. The output columns are:

    - ``first_turn``, the number of turns before the new ones, which orders the windows of a conversation;
    - ``text``, ``n_tokens`` and the number of ``repeated_turns`` at the start of the window;
    - ``loss_spans``, the zero-based ``start`` and ``length`` in code points of each new assistant text;
    - ``over_budget``, true if a single turn does not fit alongside the system turn. Turns are never truncated;
    - ``lacks_system``, true if the system turn was not repeated because it exceeds three quarters of the budget.

    Rows are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget is at least 1, and history cannot be negative")
    cell_keys = ["conv_id", "section", "cell"]
    cell_bounds = {
        "opening": "min(if(own, start, NULL))",
        "split": "min(if(own, end, NULL))",
        "closing": "max(end)",
    }
    # A cell's first turn may start well before the cell. If it does not fit with the others, it gets its own window.
    end_offsets = "if(cell > 0 AND closing - opening > room AND split < closing, array(split, closing), array(closing))"
    window_turns = (
        _assign_to_cells(
            _compute_turn_offsets(turns, tokens_expr, budget), budget, history
        )
        .withColumns(
            column_map(
                **{
                    name: f"{expr} {window_clause(cell_keys)}"
                    for name, expr in cell_bounds.items()
                }
            )
        )
        .where("opening IS NOT NULL")
        .selectExpr("*", f"posexplode({end_offsets}) AS (part, new_end)")
        .withColumns(
            column_map(
                new_start="if(part = 0, opening, split)", is_new="start >= new_start"
            )
        )
        .where(
            "end <= new_end AND (is_new OR start >= greatest(new_end - room, new_start - allowance))"
        )
    )
    windows = window_turns.groupBy(*cell_keys, "part").agg(
        *aliased_columns(
            first_turn="min(position) FILTER (WHERE is_new)",
            listed="sort_array(collect_list(struct(position, role, text, n_tokens, is_new)))",
            lacking="if(bool_or(role = 'system'), NULL, first(system))",
        )
    )
    system_turn = "struct(-1L AS position, lacking.role, lacking.text, lacking.n_tokens, false AS is_new)"
    with_system = windows.selectExpr(
        "*",
        f"if(lacking.text IS NULL, listed, array_prepend(listed, {system_turn})) AS turns",
    )
    flags = (
        f"n_tokens > {budget} AS over_budget",
        "lacking IS NOT NULL AND lacking.text IS NULL AS lacks_system",
    )
    return _render_windows(with_system).selectExpr("* EXCEPT (lacking)", *flags)


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: add their ``new_turns`` (role, text) and the ``targets`` under the loss mask."""
    turn_pattern = text(
        "(?s)"
        + "(.*?)".join(
            mark.replace("|", r"\|") for mark in (ROLE_MARK, TEXT_MARK, END_MARK)
        )
    )
    roles, texts = (
        f"regexp_extract_all(text, {turn_pattern}, {group})" for group in (1, 2)
    )
    parsed = f"zip_with({roles}, {texts}, (r, t) -> struct({unescape_control_strings('r')} AS role, {unescape_control_strings('t')} AS text))"
    target = unescape_control_strings("substring(text, span.start + 1, span.length)")
    return windows.selectExpr(
        "*",
        f"filter({parsed}, (turn, number) -> number >= repeated_turns) AS new_turns",
        f"transform(loss_spans, span -> {target}) AS targets",
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute checksums of each conversation's windows, to verify that formatting lost and duplicated nothing.

    SHA-256 is sequential, so this check, unlike the formatting, holds a conversation's text in one task.
    """
    transcript = r"array_join(transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    parts = f"struct(first_turn, {transcript} AS transcript, array_join(targets, '') AS targets)"
    aggregates = aliased_columns(
        n_turns="sum(size(new_turns))",
        parts=f"sort_array(collect_list({parts}))",
        formatted_chars="sum(length(text))",
    )
    conversations = parse_windows(windows).groupBy("conv_id").agg(*aggregates)
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.transcript, ''), 256) AS turns_sha256",
        "CAST(length(array_join(parts.targets, '')) AS BIGINT) AS loss_chars",
        "sha2(array_join(parts.targets, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def _compute_turn_offsets(
    turns: DataFrame, tokens_expr: str | None, budget: int
) -> DataFrame:
    """Add each turn's ``position``, its ``start`` and ``end`` token offsets, and the active ``system`` turn.

    If the system turn is too long to repeat, ``system`` has null text and zero tokens.
    """
    byte_lengths = (
        f"octet_length(nvl({escape_control_strings(column)}, ''))"
        for column in ("role", "text")
    )
    total_bytes = " + ".join(
        [f"{len(ROLE_MARK + TEXT_MARK + END_MARK)}L", *byte_lengths]
    )
    with_token_counts = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"{f'bigint(greatest({tokens_expr}, 0)) + {FRAME_TOKENS}' if tokens_expr else total_bytes} AS n_tokens",
    )
    fits = f"n_tokens <= {MAX_SYSTEM_SHARE * budget}"
    system_turn = f"struct(role, if({fits}, text, NULL) AS text, if({fits}, n_tokens, 0) AS n_tokens)"
    system_expr = f"if(role = 'system', {system_turn}, NULL)"
    with_offsets = with_running_aggregates(
        with_token_counts,
        by=["conv_id"],
        order=["turn IS NULL", "turn", "role", "text"],
        position=RunningAggregate("sum", "1"),
        start=RunningAggregate("sum", "n_tokens"),
        systems=RunningAggregate("sum", "int(role = 'system')"),
        system=RunningAggregate("last", system_expr),
    )
    return with_offsets.withColumns(
        column_map(
            end="start + n_tokens",
            systems="systems + int(role = 'system')",
            system=f"nvl({system_expr}, system)",
        )
    )


def _assign_to_cells(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Explode each turn into its ``own`` cell and up to two later cells that may repeat it as history.

    Cell length depends on the system turn, so each new system turn starts a new ``section`` of cells.
    """

    def cell_index_expr(offset: str) -> str:
        return f"if({offset} <= {budget}, 0, ({offset} - {budget} - 1) DIV (room - allowance) + 1)"

    return (
        turns.withColumns(
            column_map(
                room=f"greatest({budget} - nvl(system.n_tokens, 0), 1)",
                allowance=f"least({history}, room DIV 2)",
                own_cell=cell_index_expr("end"),
                last_cell=f"if(n_tokens > allowance, own_cell, {cell_index_expr('start + room')})",
            )
        )
        .selectExpr("*", "explode(sequence(own_cell, last_cell)) AS cell")
        .withColumns(
            column_map(own="cell = own_cell", section="if(cell = 0, 0, systems)")
        )
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    header = (
        f"concat('{ROLE_MARK}', {escape_control_strings('turn.role')}, '{TEXT_MARK}')"
    )
    part = f"struct({header} AS head, {escape_control_strings('turn.text')} AS body, turn.is_new AND turn.role = 'assistant' AS target)"
    span = (
        "struct(so_far.chars + length(part.head) AS start, length(part.body) AS length)"
    )
    loss_spans = f"""aggregate(
        parts,
        struct(0 AS chars, CAST(array() AS ARRAY<STRUCT<start: INT, length: INT>>) AS spans),
        (so_far, part) -> struct(
            so_far.chars + length(part.head) + length(part.body) + {len(END_MARK)} AS chars,
            if(part.target, array_append(so_far.spans, {span}), so_far.spans) AS spans),
        whole -> whole.spans)"""
    return windows.selectExpr(
        "*", f"transform(turns, turn -> {part}) AS parts"
    ).selectExpr(
        "conv_id",
        "first_turn",
        f"array_join(transform(parts, part -> concat(part.head, part.body, '{END_MARK}')), '') AS text",
        "aggregate(turns.n_tokens, 0L, (total, tokens) -> total + tokens) AS n_tokens",
        "size(filter(turns, turn -> NOT turn.is_new)) AS repeated_turns",
        f"{loss_spans} AS loss_spans",
        "lacking",
    )
