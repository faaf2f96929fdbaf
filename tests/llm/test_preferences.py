"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from ordermill.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpora import collect_row_counts, with_conflicting_columns

COMPACT_TEMPLATE = ChatTemplate("[", "]", ".", " ", "a")


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "side string, conv_id bigint, turn bigint, role string, text string"
    )


def render_messages(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def assistant_replies(messages):
    return [f"{text}<|im_end|>" for role, text in messages if role == "assistant"]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_pairs_match_brute_force(spark, turns_per_part):
    rng = random.Random(2)

    def random_messages(max_turns):
        texts = ["", "yes", "né\n😀", "long " * 2000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = [
        (prefix + random_messages(6), prefix + random_messages(6))
        for prefix in (random_messages(7) for _ in range(150))
    ]
    conversations = (
        (side, conv_id, turns)
        for conv_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
    )
    turns_df = make_turns_df(
        spark,
        [
            (*key, i, *turn)
            for *key, turns in conversations
            for i, turn in enumerate(turns)
        ],
    )
    parts = defaultdict(list)
    for row in (
        format_preferences(turns_df, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        parts[row.conv_id].append(row)

    for conv_id, pair in enumerate(pairs):
        rows, prefix_len = parts[conv_id], len(commonprefix(pair))
        assert sum(row.shared_turns for row in rows) == prefix_len
        assert "".join(row.prompt for row in rows) == render_messages(
            pair[0][:prefix_len]
        )
        usable = all(assistant_replies(turns[prefix_len:]) for turns in pair)
        assert all((row.parts, row.usable) == (len(rows), usable) for row in rows)
        for side, turns in zip(SIDES, pair):
            assert "".join(row[side] for row in rows) == render_messages(
                turns[prefix_len:]
            )
            training_targets = [
                row[side][span.start : span.end]
                for row in rows
                for span in row[f"{side}_mask"]
            ]
            assert training_targets == assistant_replies(turns[prefix_len:])


@pytest.mark.parametrize("number", [None, 7])
def test_turns_with_same_turn_number_are_split_into_parts(spark, number):
    texts = [f"{i:04}" for i in range(950)]
    tied_turns = [(None, 1, number, "a", text) for text in texts * 2]
    final_turns = [("chosen", 1, 9, "a", "good"), ("rejected", 1, 9, "a", "bad")]
    turns_df = make_turns_df(spark, [*tied_turns, *final_turns, (None, 2, 0, "u", "q")])
    *parts, other_conv = (
        format_preferences(turns_df, COMPACT_TEMPLATE, turns_per_part=100)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [part.shared_turns for part in parts] == [100] * 9 + [50]
    assert "".join(part.prompt for part in parts) == "".join(
        f"[a]{text}. " for text in texts
    )
    assert (parts[-1].chosen, parts[-1].rejected, other_conv.prompt) == (
        "[a]good. ",
        "[a]bad. ",
        "[u]q. ",
    )


def test_finds_shared_prefix_despite_different_turn_numbers(spark):
    chosen = [("chosen", 1, i, "a", text) for i, text in enumerate(["x", "y", "good"])]
    rejected = [
        ("rejected", 1, 5000 * i, "a", text) for i, text in enumerate(["x", "y", "bad"])
    ]
    result = format_preferences(
        make_turns_df(spark, chosen + rejected), COMPACT_TEMPLATE
    )
    assert collect_row_counts(result, "prompt", "chosen", "rejected") == {
        ("[a]x. [a]y. ", "[a]good. ", "[a]bad. "): 1
    }


def test_nulls_ties_duplicates_and_conflicting_columns(spark):
    prompt_turns = [
        (None, 2, None, None, None),
        ("chosen", 2, 0, "u", "q"),
        (None, 2, 0, "u", "q"),
        (None, 2, 0, "s", "z"),
    ]
    final_turns = [
        ("chosen", 2, 1, "a", "good"),
        ("rejected", 2, 5, "a", "bad"),
        ("draft", 2, 1, "a", "unused"),
        (None,) * 5,
    ]
    turns_df = make_turns_df(
        spark, [*prompt_turns, *final_turns, ("chosen", 1, 0, "a", "alone")]
    )
    result = format_preferences(
        with_conflicting_columns(turns_df, "key", "part", "chosen"), COMPACT_TEMPLATE
    )
    assert collect_row_counts(
        result, "conv_id", "prompt", "chosen", "rejected", "usable"
    ) == Counter(
        [
            (2, "[unknown]. [s]z. [u]q. ", "[a]good. ", "[a]bad. ", True),
            (1, "", "[a]alone. ", "", False),
        ]
    )


def test_empty_table(spark):
    assert format_preferences(make_turns_df(spark, [])).collect() == []
