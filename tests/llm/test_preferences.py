"""Round-trip tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from quayside.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import assert_no_python_udfs, with_placeholder_columns
from tests.support import to_multiset, make_df

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("<", ":", ">", "")


def make_pair_rows(pair_id, chosen, rejected):
    messages_by_side = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, turn, *message)
        for side, messages in messages_by_side.items()
        for turn, message in enumerate(messages)
    ]


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_prompt_and_completion_reconstruct_each_conversation(spark, turns_per_row):
    rng = random.Random(0)

    def generate_turns(min_turns):
        roles = ["user", "assistant"]
        texts = ["", "yes", "é 😀\n"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(min_turns, 4))
        ]

    pairs = [
        (prefix + generate_turns(0), prefix + generate_turns(0))
        for prefix in (generate_turns(1) for _ in range(150))
    ]
    rows = [
        row
        for pair_id, pair in enumerate(pairs)
        for row in make_pair_rows(pair_id, *pair)
    ]
    rng.shuffle(rows)
    formatted_df = format_preferences(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_row=turns_per_row
    )
    assert_no_python_udfs(formatted_df)
    formatted_rows = formatted_df.orderBy("part").collect()

    for pair_id, (chosen, rejected) in enumerate(pairs):
        parts = [row for row in formatted_rows if row.pair_id == pair_id]
        prefix_length = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected, strict=False),
                )
            )
        )
        assert "".join(row.prompt for row in parts) == render_chatml(
            chosen[:prefix_length]
        )
        assert sum(row.prompt_turns for row in parts) == prefix_length
        assert (
            max(row.prompt_turns + row.chosen_turns for row in parts) <= turns_per_row
        )
        for side, completion in (
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            assert "".join(row[side] for row in parts) == render_chatml(completion)
            loss_mask_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert loss_mask_texts == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_pair_with_many_messages_per_turn_is_chunked_without_data_loss(spark):
    prompt = [
        (1, side, 0, "user", f"q{n}")
        for side in ("chosen", "rejected")
        for n in range(600)
    ]
    answers = [
        (1, side, 1, "assistant", f"{side}{n}")
        for side in ("chosen", "rejected")
        for n in range(600)
    ]
    rows = format_preferences(
        make_df(spark, TURNS_SCHEMA, prompt + answers), PLAIN_TEMPLATE, turns_per_row=50
    ).collect()
    assert (
        max(row.prompt_turns + row.chosen_turns + row.rejected_turns for row in rows)
        <= 100
    )
    for section, prefix in (
        ("prompt", "<user:q"),
        ("chosen", "<assistant:chosen"),
        ("rejected", "<assistant:rejected"),
    ):
        messages = "".join(row[section] for row in rows).split(">")[:-1]
        assert sorted(messages) == sorted(f"{prefix}{n}" for n in range(600))


def test_handles_edge_case_rows(spark):
    question = ("user", "q")
    long_text = "x" * 1_000_000
    rows = [
        *make_pair_rows(
            1, [question, ("assistant", long_text)], [question, ("assistant", None)]
        )
        * 2,
        *make_pair_rows(2, [question], [question]),
        *make_pair_rows(3, [question, ("assistant", "a")], []) * 3000,
        *make_pair_rows(4, [("assistant", "a>")], [("assistant", "b")]),
        *[(5, side, None, None, "first") for side in ("chosen", "rejected")],
        *[(5, "chosen", 0, "assistant", text) for text in "ba"],
        (None, "chosen", 0, "user", "no pair"),
        (6, None, 0, "user", "no side"),
    ]
    turns = with_placeholder_columns(
        make_df(spark, TURNS_SCHEMA, rows), "part", "fork", "chosen", "prompt"
    )
    assert to_multiset(
        format_preferences(turns, PLAIN_TEMPLATE).select(
            "pair_id", "prompt", "chosen", "rejected", "is_usable"
        )
    ) == to_multiset(
        [
            (1, "<user:q>", f"<assistant:{long_text}>", "<assistant:>", True),
            (2, "<user:q>", "", "", False),
            (3, "", "<user:q><assistant:a>", "", False),
            (4, "", "<assistant:a>>", "<assistant:b>", False),
            (5, "<unknown:first>", "<assistant:a><assistant:b>", "", False),
        ]
    )


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(make_df(spark, TURNS_SCHEMA, [])).collect() == []
