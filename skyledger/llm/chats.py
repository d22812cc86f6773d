"""Repair conversation roles at minimum cost and render the conversations for training.

A state machine defines the valid role transitions. Dynamic programming over it decides whether to keep each
turn, merge it into the previous message, relabel it, or insert empty messages before it.

Very long conversations are split into parts that are repaired by separate tasks. Each part first computes its
cost for every pair of entry and exit states. The minimum-cost path through these gives the same repair as
processing the conversation unsplit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.corpus import sanitize_text
from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import RowOrder, sum_before, with_window_lookups
from skyledger.plans.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")

# A state is the role of the last message, or START. A turn without a recognized role is UNKNOWN.
SYSTEM, USER, ASSISTANT, TOOL, START = range(5)
UNKNOWN = 4

ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}

# The names that chat datasets use for each role.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
    TOOL: ("tool", "function", "observation"),
}

MAX_TURNS_PER_PART = 1000

# Sequences of empty messages that may be inserted before a turn, shortest first.
_INSERTIONS = ((), (USER,), (ASSISTANT,), (USER, ASSISTANT))

_RESULT_SCHEMA = """
    part long, rendered string, assistant_spans array<struct<start: int, end: int>>, roles array<string>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, repair_cost long
"""


@dataclass(frozen=True)
class RepairRules:
    """The cost of each repair operation, and the constraint on a conversation's final role."""

    merge: int = 2
    insertion: int = 3
    relabel: int = 4
    # Cost of assigning a role to a turn whose role is unknown.
    label: int = 1
    must_end_with_reply: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markup used to render messages. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    # Occurrences in message text are escaped by inserting a space, so they cannot be parsed as markup.
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")


class RepairAction(NamedTuple):
    """The repair applied to a single turn."""

    role: int
    cost: int
    is_merged: bool
    inserted: tuple[int, ...]


class RoleRepairer:
    """Finds the minimum-cost repair actions. Ties are broken by role order in `ROLES`."""

    def __init__(self, rules: RepairRules) -> None:
        self.endings = (
            (ASSISTANT,)
            if rules.must_end_with_reply
            else (SYSTEM, USER, ASSISTANT, TOOL)
        )
        self._moves = {
            pair: list(self._legal_moves(*pair, rules))
            for pair in product(range(START + 1), repeat=2)
        }

    @staticmethod
    def _legal_moves(
        state: int, input_role: int, rules: RepairRules
    ) -> Iterator[RepairAction]:
        """Yield the cheapest action for each role a turn may take. Turns are never relabelled as system or tool."""
        for role in sorted({input_role, USER, ASSISTANT} - {UNKNOWN}):
            label_cost = (
                0
                if role == input_role
                else rules.label if input_role == UNKNOWN else rules.relabel
            )
            candidates = (
                [RepairAction(role, label_cost + rules.merge, True, ())]
                if role == state
                else []
            )
            for inserted in _INSERTIONS:
                if all(
                    dst in ALLOWED_TRANSITIONS[src]
                    for src, dst in pairwise((state, *inserted, role))
                ):
                    candidates.append(
                        RepairAction(
                            role,
                            label_cost + rules.insertion * len(inserted),
                            False,
                            inserted,
                        )
                    )
            if candidates:
                yield min(candidates, key=lambda action: action.cost)

    def repair(
        self, roles: Sequence[int], entry: int, end_states: Sequence[int]
    ) -> list[RepairAction] | None:
        """Return one action per turn leading from state `entry` to one of `end_states`, or None if unreachable."""
        return _min_cost_path(
            [
                [self._moves[state, role] for state in range(START + 1)]
                for role in roles
            ],
            entry,
            end_states,
        )

    def crossings(self, roles: Sequence[int]) -> list[list[tuple[int, int]]]:
        """Return a part's (exit state, cost) transitions for each entry state, in tie-break order."""

        def get_transitions(entry: int) -> list[tuple[int, int]]:
            repairs = sorted(
                filter(
                    None,
                    (
                        self.repair(roles, entry, [end_state])
                        for end_state in range(START)
                    ),
                )
            )
            return [
                (actions[-1].role, sum(action.cost for action in actions))
                for actions in repairs
            ]

        return [get_transitions(entry) for entry in range(START + 1)]


def _min_cost_path(
    steps: Sequence[Sequence[Sequence]], state: int, end_states: Sequence[int]
) -> list | None:
    """Return the minimum-cost path as one edge per step, or None if there is no path.

    `steps[i][state]` lists the outgoing edges as (next state, cost, ...). Ties go to the first edge listed.
    """
    cost_to_go = [
        [0 if end_state in end_states else math.inf for end_state in range(START + 1)]
    ]
    for step in reversed(steps):
        cost_to_go.append(
            [
                min(
                    (edge[1] + cost_to_go[-1][edge[0]] for edge in edges),
                    default=math.inf,
                )
                for edges in step
            ]
        )
    if cost_to_go.pop()[state] == math.inf:
        return None
    path = []
    for step, remaining_costs in zip(steps, reversed(cost_to_go), strict=True):
        total_costs = [edge[1] + remaining_costs[edge[0]] for edge in step[state]]
        path.append(step[state][total_costs.index(min(total_costs))])
        state = path[-1][0]
    return path


def _render(
    part: dict, actions: Sequence[RepairAction], template: ChatTemplate
) -> dict:
    """Render one conversation part. A message is closed when the next one opens or the last part ends."""
    fragments, spans, roles, state, offset = [], [], [], part["entry"], 0

    def write(text: str, is_assistant: bool) -> None:
        nonlocal offset
        if is_assistant:
            start = spans.pop()[0] if spans and spans[-1][1] == offset else offset
            spans.append((start, offset + len(text)))
        fragments.append(text)
        offset += len(text)

    for text, action in zip(part["texts"], actions, strict=True):
        for role in () if action.is_merged else (*action.inserted, action.role):
            write(template.closing * (state != START), state == ASSISTANT)
            write(template.opening.format(role=ROLES[role]), False)
            roles.append(ROLES[role])
            state = role
        for marker in template.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        write(template.between_merged * action.is_merged + text, state == ASSISTANT)
    if part["is_last"]:
        write(template.closing, state == ASSISTANT)
    return {
        "rendered": "".join(fragments),
        "assistant_spans": spans,
        "roles": roles,
        "n_turns": len(actions),
        "n_merged": sum(action.is_merged for action in actions),
        "n_relabelled": sum(
            action.role != input_role
            for action, input_role in zip(actions, part["given"], strict=True)
        ),
        "n_inserted": sum(len(action.inserted) for action in actions),
        "repair_cost": sum(action.cost for action in actions),
    }


def _role_id(role: Column) -> Column:
    map_args = [
        F.lit(item)
        for role_id, aliases in ROLE_ALIASES.items()
        for alias in aliases
        for item in (alias, role_id)
    ]
    return F.coalesce(F.create_map(*map_args)[F.lower(F.trim(role))], F.lit(UNKNOWN))


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Return one row per part with the input roles (`given`) and `texts` of its deduplicated, sorted turns."""
    parts = turns.groupBy("key", "part").agg(
        F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns")
    )
    return parts.selectExpr(
        "key", "part", "turns.place.role AS given", "turns.text AS texts"
    )


def _resolve_part_boundaries(
    turns: DataFrame, repairer: RoleRepairer, max_turns: int
) -> DataFrame:
    """Split long conversations into parts, with the `entry` and `endings` states of the globally optimal repair."""

    @F.arrow_udf("array<array<array<long>>>")
    def get_transitions(part_roles: pa.Array) -> pa.Array:
        return pa.array(
            map(repairer.crossings, part_roles.to_pylist()),
            pa.list_(pa.list_(pa.list_(pa.int64()))),
        )

    @F.arrow_udf("array<int>")
    def find_boundary_states(chains: pa.Array) -> pa.Array:
        paths = (
            _min_cost_path(chain, START, repairer.endings)
            for chain in chains.to_pylist()
        )
        return pa.array(
            [[START, *(state for state, _ in path)] for path in paths],
            pa.list_(pa.int32()),
        )

    turns = materialize(turns.distinct())
    numbered = with_window_lookups(
        turns, RowOrder.sampled(turns, ["key"], ["place"]), number=sum_before(F.lit(1))
    )
    parts = materialize(
        _collect_turns(numbered.withColumn("part", F.expr(f"number div {max_turns}")))
    )
    chain = F.sort_array(F.collect_list(F.struct("part", "crossings")))[
        "crossings"
    ].alias("chain")
    chains = (
        parts.select("key", "part", get_transitions("given").alias("crossings"))
        .groupBy("key")
        .agg(chain)
    )
    states = F.col("states")
    boundary_structs = F.transform(
        F.slice(states, 2, F.size(states)),
        lambda end_state, part_idx: F.struct(
            part_idx.cast("long").alias("part"),
            states[part_idx].alias("entry"),
            F.array(end_state).alias("endings"),
            (part_idx == F.size(states) - 2).alias("is_last"),
        ),
    )
    boundaries = chains.withColumn("states", find_boundary_states("chain")).select(
        "key", F.inline(boundary_structs)
    )
    return parts.join(boundaries, ["key", "part"])


def format_chats(
    turns: DataFrame,
    rules: RepairRules = RepairRules(),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair and render turns (`conv_id`, `turn`, `role`, `text`), returning one row per `conv_id` and `part`.

    Each row has the `rendered` text, its `assistant_spans` for use as a loss mask (code point offsets, including
    closing markup), the `roles` of the messages it opens, the repair counts and the total `repair_cost`. Only
    conversations longer than `max_turns` have parts beyond 0; concatenate the parts in order for the full text.

    Turns are sorted by `turn`, nulls last, with ties broken by role and then by text hash. Duplicate rows are
    dropped. Null text is treated as empty, null or unknown roles are inferred, and all rows with a null
    `conv_id` form one conversation. Other columns are ignored. Empty input yields empty output.
    """
    repairer = RoleRepairer(rules)
    text = sanitize_text("text")
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                part
                | _render(
                    part,
                    repairer.repair(part["given"], part["entry"], part["endings"]),
                    template,
                )
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        _role_id(F.col("role")).alias("role"),
        F.xxhash64(text).alias("hash"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        F.struct("conv_id").alias("key"), sort_key.alias("place"), text.alias("text")
    )
    long_keys = materialize(
        turns.groupBy("key").count().where(F.col("count") > max_turns).select("key")
    )
    short_convs, long_convs = (
        join_lookup(turns, long_keys, ["key"], how, spread_by="place")
        for how in ("anti", "semi")
    )
    default_bounds = {
        "entry": F.lit(START),
        "endings": F.lit(list(repairer.endings)),
        "is_last": F.lit(True),
    }
    parts = _collect_turns(
        short_convs.withColumn("part", F.lit(0).cast("long"))
    ).withColumns(default_bounds)
    if not long_keys.isEmpty():
        parts = parts.unionByName(
            _resolve_part_boundaries(long_convs, repairer, max_turns)
        )
    return parts.select("key.conv_id", *parts.columns[1:]).mapInArrow(
        render_parts, schema
    )
