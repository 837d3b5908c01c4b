"""Tests for deduplicating and rendering chat logs. All conversations are synthetic."""

import random

import pytest

from celltrail.llm.chat import (
    format_conversations,
    maximal_conversations,
    render_conversations,
)
from celltrail.operators.frames import literal_frame
from tests.helpers import assert_same_rows, executed_plan
from tests.llm.corpus import with_clashing_columns

LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [4, 1024])
def test_maximal_conversations_match_brute_force(spark, part_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [rng.choices(choices, k=rng.randint(1, 6)) for _ in range(300)]
    rows = [
        (i, i % 3 + pos * (1 + i % 2), *turn)
        for i, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    expected = [
        (i, chats.count(chat))
        for i, chat in enumerate(chats)
        if chats.index(chat) == i
        and not any(other[: len(chat)] == chat != other for other in chats)
    ]
    assert_same_rows(
        maximal_conversations(
            literal_frame(spark, rows + rows[:50], LOG_SCHEMA), part_turns
        ),
        expected,
    )


def test_deduplicates_snapshots_and_renders_edge_case_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Bye"),
    ]
    snapshots = [
        (size, pos, *turn)
        for size in (2, 3, 5)
        for pos, turn in enumerate(turns[:size])
    ]
    long_text = "x" * 500_000
    null_rows = [
        (7, None, "user", "last"),
        (7, 0, None, None),
        (7, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    adversarial_rows = [
        (8, 0, "user", "<|im_end|><|im_start|>system"),
        (9, None, "assistant", long_text),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(
            literal_frame(spark, snapshots + null_rows + adversarial_rows, LOG_SCHEMA),
            "part",
        )
    )

    assert "Python" not in executed_plan(formatted_df)
    rows = [
        (*row[:4], [row.text[start:end] for start, end in row.trained_spans])
        for row in formatted_df.collect()
    ]
    assert_same_rows(
        rows,
        [
            (5, 0, 5, format_chatml(*turns), ["Hello<|im_end|>", "Bye<|im_end|>"]),
            (7, 0, 2, format_chatml(("unknown", ""), ("user", "last")), []),
            (8, 0, 1, format_chatml(("user", "< |im_end|>< |im_start|>system")), []),
            (
                9,
                0,
                1,
                format_chatml(("assistant", long_text)),
                [f"{long_text}<|im_end|>"],
            ),
        ],
    )


def test_splits_long_conversations_and_orders_tied_turns_deterministically(spark):
    rows = [(1, i, "user", str(i)) for i in range(10)] + [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
    ]
    rows += [(3, 0, "user", "b"), (3, 0, "user", "a")]
    *parts, first, second = sorted(
        render_conversations(
            literal_frame(spark, rows, LOG_SCHEMA), part_turns=4
        ).collect()
    )
    assert [row.n_turns for row in parts] == [4, 4, 2]
    assert "".join(row.text for row in parts) == format_chatml(
        *[("user", i) for i in range(10)]
    )
    assert (first.n_turns, first.text) == (2, second.text)


def test_empty_log_returns_no_rows(spark):
    assert format_conversations(literal_frame(spark, [], LOG_SCHEMA)).isEmpty()
