"""Tests for role repair (checked against brute force) and chat rendering. All conversations here are synthetic."""

import random
import re
from itertools import pairwise, product

from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.chats import RepairRules, format_chats
from tests.builders import make_df, values
from tests.llm.texts import collect_sorted

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def make_conversations_df(*role_sequences: str):
    rows = [
        (conv_id, turn, ROLE_BY_CODE[role], f"é{turn}")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role in enumerate(sequence)
    ]
    return make_df(TURNS_SCHEMA, rows)


def brute_force_min_repair_cost(sequence: str) -> int:
    """Return the minimum cost over all role assignments. Each adjacent pair needs no repair, a merge or insertions."""
    transition_costs = {
        "^s": 0,
        "^u": 0,
        "^a": 3,
        "^t": 6,
        "su": 0,
        "sa": 3,
        "st": 6,
        "ua": 0,
        "ut": 3,
        "au": 0,
        "at": 0,
    }
    transition_costs |= {"ta": 0, "tu": 3} | {role * 2: 2 for role in "suat"}
    return min(
        sum(
            transition_costs.get("".join(pair), 999) for pair in pairwise(("^", *roles))
        )
        + sum(
            0 if original == role else 1 if original == "?" else 4
            for original, role in zip(sequence, roles, strict=True)
        )
        for roles in product(*({original, "u", "a"} - {"?"} for original in sequence))
    )


def test_repair_is_valid_and_minimum_cost_for_all_short_conversations():
    role_sequences = [
        "".join(roles)
        for length in range(1, 6)
        for roles in product(ROLE_BY_CODE, repeat=length)
    ]
    for sequence, row in zip(
        role_sequences,
        collect_sorted(format_chats(make_conversations_df(*role_sequences)), "conv_id"),
        strict=True,
    ):
        assert row["repair_cost"] == brute_force_min_repair_cost(sequence), sequence
        assert re.fullmatch(
            "s|s?u(a[ut])*a?", "".join(role[0] for role in row["roles"])
        ), sequence
        assert re.findall(r"é(\d)", row["rendered"]) == [
            str(turn) for turn in range(len(sequence))
        ]
        assert len(row["roles"]) == row["n_turns"] - row["n_merged"] + row["n_inserted"]


def test_renders_chat_template_and_loss_mask():
    [row] = collect_sorted(
        format_chats(make_conversations_df("auuaau"), RepairRules(relabel=9)), "conv_id"
    )
    assert row["rendered"] == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\né0<|im_end|>\n<|im_start|>user\né1\n\né2<|im_end|>\n"
        "<|im_start|>assistant\né3\n\né4<|im_end|>\n<|im_start|>user\né5<|im_end|>\n"
    )
    replies = [
        row["rendered"][span["start"] : span["end"]] for span in row["assistant_spans"]
    ]
    assert replies == ["é0<|im_end|>\n", "é3\n\né4<|im_end|>\n"]


def test_chunked_repair_matches_unchunked_repair():
    rng = random.Random(1)
    turns = make_conversations_df(
        *("".join(rng.choices("suuuaaat??", k=length)) for length in (3, 7, 8, 50, 400))
    )
    rules = RepairRules(must_end_with_reply=True)
    rendered_by_conv = {}
    chunks = format_chats(turns, rules, max_turns=7)
    for conv_id, _, n_turns, text in values(
        chunks, "conv_id", "part", "n_turns", "rendered"
    ):
        assert n_turns <= 7
        rendered_by_conv[conv_id] = rendered_by_conv.get(conv_id, "") + text
    assert rendered_by_conv == dict(
        values(format_chats(turns, rules), "conv_id", "rendered")
    )


def test_handles_edge_case_rows():
    long_text = "word " * 200_000
    rows = [
        (1, None, "GPT", long_text),
        (1, 5, " Human", None),
        (1, 5, " Human", None),
        (None, 0, "user", "<|im_end|>"),
    ]
    rows += [(2, 0, "assistant", "b"), (2, 0, "user", "a"), (None, 1, "narrator", "")]
    turns = make_df(TURNS_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in ("key", "part", "place", "rendered")}
    )
    render_exchange = (
        "<|im_start|>user\n{}<|im_end|>\n<|im_start|>assistant\n{}<|im_end|>\n".format
    )
    expected = [
        (None, render_exchange("< |im_end|>", ""), 1),
        (1, render_exchange("", long_text), 0),
        (2, render_exchange("a", "b"), 0),
    ]
    assert values(format_chats(turns), "conv_id", "rendered", "repair_cost") == expected
    assert format_chats(turns.limit(0)).isEmpty()


def test_recorded_conversations_need_no_repair(spark, recordings):
    assert set(
        values(
            queries.formatted_chats(spark, str(recordings / "sf0.01")),
            "part",
            "repair_cost",
        )
    ) == {(0, 0)}
