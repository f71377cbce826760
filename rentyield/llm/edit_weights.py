"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, as a shortest-path problem.

The graph has a layer of four nodes, the states of that pattern, before and after each *step*. An edge is one way
to edit the step's turn. Its weight is a packed integer: the high bits hold the cost, and the low bits have one byte
per step, which encodes the edge's one or two edit letters as hexadecimal digits, right-padded with zero. Letters
are numbered in ASCII order, so the minimum total weight gives the cheapest repair and, among equal costs, the
lexicographically smallest audit string. No explicit tie-breaking is needed, and the audit is decoded from the weight.

A sequence of steps can be collapsed into one step with an edge per pair of states, whose byte is the rank of its
edit letters. This lets the blocks of a long conversation be solved independently while staying globally optimal.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# For each state, the next state by allowed role initial. Inserted and relabeled turns take the first role listed.
ROLE_TRANSITIONS = (
    {"u": AFTER_USER, "s": AFTER_SYSTEM},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
EDIT_LETTERS = "DIKR"
# A *shape* has one character per step: the turn's role initial (``o`` for any other role), uppercased if the turn is
# truncated; ``x`` for a turn that must be deleted; and ``$`` for the end, which transitions back to ``OPENING``.
OTHER_ROLE, DOOMED, END = "o", "x", "$"

_TO_DIGITS = str.maketrans(EDIT_LETTERS, "1234")
_TO_LETTERS = str.maketrans("1234", EDIT_LETTERS, "0")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for not deleting a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            not all(
                isinstance(cost, int) and 0 <= cost < 2**20 for cost in astuple(self)
            )
            or not self.insert
        ):
            raise ValueError(
                "costs are integers from 0 to about a million, and inserting is never free"
            )


class Edge(NamedTuple):
    """A state transition within a step. For edges with the same source, ``code`` sorts in audit string order."""

    source: int
    target: int
    cost: int
    code: int

    @property
    def letters(self) -> str:
        """The edit letters of an edge for a single turn or for the end of the conversation."""
        return f"{self.code:02x}".translate(_TO_LETTERS)


Step = Sequence[Edge]


def build_steps_by_shape(costs: EditCosts) -> dict[str, Step]:
    """Map each shape character to its edges.

    Two consecutive insertions return to the same state, so they are only useful at the end. Inserting before a
    deleted turn is omitted because the same insertion after it always wins the tie-break.
    """

    def make_edge(source: int, target: int, cost: int, letters: str) -> Edge:
        return Edge(
            source, target, cost, int(letters.translate(_TO_DIGITS).ljust(2, "0"), 16)
        )

    def advance_state(state: int, num_turns: int) -> int:
        return (
            advance_state(next(iter(ROLE_TRANSITIONS[state].values())), num_turns - 1)
            if num_turns
            else state
        )

    deletions = [make_edge(state, state, costs.delete, "D") for state in STATES]
    steps = {DOOMED: deletions, END: []}
    for state, num_inserts in product(STATES, range(3)):
        if advance_state(state, num_inserts) in (OPENING, AFTER_ASSISTANT):
            steps[END].append(
                make_edge(state, OPENING, num_inserts * costs.insert, "I" * num_inserts)
            )
    for initial, truncated, state, num_inserts in product(
        "sua" + OTHER_ROLE, (False, True), STATES, range(2)
    ):
        edges = steps.setdefault(
            initial.upper() if truncated else initial, [*deletions]
        )
        state_after_inserts, cost = (
            advance_state(state, num_inserts),
            num_inserts * costs.insert + truncated * costs.truncated,
        )
        edges.append(
            make_edge(
                state,
                advance_state(state_after_inserts, 1),
                cost + costs.rerole,
                "I" * num_inserts + "R",
            )
        )
        if initial in ROLE_TRANSITIONS[state_after_inserts]:
            edges.append(
                make_edge(
                    state,
                    ROLE_TRANSITIONS[state_after_inserts][initial],
                    cost,
                    "I" * num_inserts + "K",
                )
            )
    return steps


def shortest_path_weights(steps: Sequence[Step], entry: int) -> dict[int, int]:
    """Return the minimum path weight from state ``entry`` to each state reachable after the last step."""
    cost_shift, distances = 8 * len(steps), {entry: 0}
    for code_shift, edges in zip(range(cost_shift - 8, -1, -8), steps, strict=True):
        prev_distances, distances = distances, {}
        for source, target, cost, code in edges:
            if source in prev_distances:
                weight = prev_distances[source] + (
                    cost << cost_shift | code << code_shift
                )
                distances[target] = min(weight, distances.get(target, weight))
    return distances


def best_path(steps: Sequence[Step], entry: int, exit_state: int) -> list[Edge]:
    """Return the shortest path between two states as one edge per step, decoded from its weight."""
    weight, state, path = shortest_path_weights(steps, entry)[exit_state], entry, []
    for code, edges in zip(
        _extract_edit_codes(weight, len(steps)).to_bytes(len(steps)), steps, strict=True
    ):
        path.append(
            next(edge for edge in edges if edge.code == code and edge.source == state)
        )
        state = path[-1].target
    return path


def as_one_step(steps: Sequence[Step]) -> Step:
    """Collapse ``steps`` into one step whose edges are the shortest paths between each pair of states."""
    edges = []
    for entry in STATES:
        weights = shortest_path_weights(steps, entry)
        ranked_states = sorted(
            weights, key=lambda state: _extract_edit_codes(weights[state], len(steps))
        )
        edges += [
            Edge(entry, state, weights[state] >> 8 * len(steps), rank)
            for rank, state in enumerate(ranked_states)
        ]
    return edges


def flatten(step: Step) -> list[int]:
    """Serialize a step to a flat list of integers for storage in a column."""
    return [value for edge in step for value in edge]


def unflatten(values: Iterable[int]) -> Step:
    """Deserialize a step from the output of ``flatten``."""
    return [Edge(*fields) for fields in batched(values, len(Edge._fields))]


def _extract_edit_codes(weight: int, steps: int) -> int:
    return weight & (1 << 8 * steps) - 1
