"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from statistics import mean

import pytest
from pyspark.sql.functions import col

from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.llm.chat import (
    format_conversations,
    format_trees,
    extract_loss_text,
    parse_turns,
)
from stationlake.llm.reply_trees import (
    to_reply_chains,
    select_best_paths,
    build_chain_links,
)
from tests.compare import collect_dicts, settings
from tests.llm.corpora import by_id, make_df, with_conflicting_columns

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def texts_by_rank(paths_df) -> dict[tuple, list[str]]:
    return {
        (path["tree_id"], path["rank"]): [turn["text"] for turn in path["turns"]]
        for path in collect_dicts(paths_df)
    }


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
@pytest.mark.parametrize("small_tree", [10, 256])
def test_best_paths_match_brute_force(spark, broadcast_limit, small_tree):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id, lookback in enumerate([1, 2, 3, 5, 100]):
        message_ids, paths = rng.sample(range(1000), 37), []
        scores = {message_id: float(rng.randrange(4)) for message_id in message_ids}
        for message_id in message_ids:
            ancestors = rng.choice(paths[-lookback:]) if paths else []
            paths.append([*ancestors, message_id])
            rows.append(
                (
                    tree_id,
                    message_id,
                    ancestors[-1] if ancestors else None,
                    "user",
                    str(message_id),
                    scores[message_id],
                )
            )
        leaf_paths = [
            path for path in paths if not any(other[:-1] == path for other in paths)
        ]
        leaf_paths.sort(
            key=lambda path: (-mean(map(scores.get, path)), -len(path), path[-1])
        )
        expected |= {
            (tree_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths[:3], 1)
        }
    with settings(spark, {BROADCAST_LIMIT_KEY: broadcast_limit}):
        paths = select_best_paths(
            make_df(spark, rows, MESSAGES_SCHEMA), per_tree=3, small_tree=small_tree
        )
        assert texts_by_rank(paths) == expected


@pytest.mark.parametrize("small_tree", [0, 256])
def test_best_paths_handle_malformed_trees(spark, small_tree):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, None, None, float("nan")),
        (1, 3, 1, "assistant", "first version", 1.0),
        (1, 3, 1, "assistant", "better version", 2.0),
        (1, None, 1, "assistant", "no id", 9.0),
        (2, 1, 1, "user", "replies to itself", 1.0),
        (2, 2, 1, "assistant", "below that", 1.0),
        *((3, i, (i + 1) % 3, "user", "in a cycle", 1.0) for i in range(3)),
        *((3, i, i - 1, "user", "below the cycle", 9.0) for i in range(3, 12)),
        (3, 50, None, "user", "beside the cycle", 0.0),
        (None, 1, None, "user", "no tree", 1.0),
        (None, 2, 1, "assistant", "still answered", 1.0),
    ]
    paths_df = select_best_paths(
        make_df(spark, rows, MESSAGES_SCHEMA), per_tree=5, small_tree=small_tree
    )
    assert texts_by_rank(paths_df) == {
        (1, 1): ["orphan", "better version"],
        (1, 2): ["orphan", ""],
        (3, 1): ["beside the cycle"],
        (None, 1): ["no tree", "still answered"],
    }


def test_formatting_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "\n",
        "﻿",
        "\U0001f600$1",
    ]

    def random_markup() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", random_markup()]),
            random_markup(),
        )
        for conv_id in range(100)
        for turn in range(4)
    ]
    rows += [(100, 0, "user", "a < b"), (100, 1, "assistant", "é</turn>")]
    rows += [
        (None, 1, None, None),
        (None, 5, "assistant", "x" * 300_000),
        (None, None, "user", "last"),
    ]
    rows += [
        (101, 0, "assistant", "a"),
        (101, 0, "assistant", "a"),
        (101, 0, "assistant", "b"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows[::-1], TURNS_SCHEMA))
    )
    text_col = col("text")
    parsed_cols = {
        "turns": parse_turns(text_col),
        "masked": extract_loss_text(text_col, col("loss_spans")),
    }
    actual = by_id(formatted_df.withColumns(parsed_cols), "tree_id")

    assert actual.keys() == {row[0] for row in rows}
    for conv_id, conversation in actual.items():
        turns = [
            {"role": row[2] or "", "text": row[3] or ""}
            for row in rows
            if row[0] == conv_id
        ]
        assert conversation["turns"] == turns
        assert conversation["masked"] == "".join(
            t["text"] for t in turns if t["role"] == "assistant"
        )
        for delimiter in ("<turn>", "<text>", "</turn>"):
            assert conversation["text"].count(delimiter) == len(turns)
    assert (
        actual[100]["text"]
        == "<turn>user<text>a < b</turn>\n<turn>assistant<text>é<\\/turn></turn>\n"
    )
    assert actual[100]["loss_spans"] == [{"start": 50, "end": 59}]


def test_empty_input_returns_no_conversations(spark):
    assert format_trees(make_df(spark, [], MESSAGES_SCHEMA)).isEmpty()
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_chain_links_match_reply_chains(spark):
    rows = [
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", ""),
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    links_df = build_chain_links(turns_df)
    expected_df = to_reply_chains(turns_df).select(links_df.columns)
    assert Counter(links_df.collect()) == Counter(expected_df.collect())


def get_text_shuffle_columns(spark, turn_counts: dict) -> list[str]:
    """Return the input columns of each text shuffle, given the turn count per conversation."""
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    formatted_df = format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf), redirect_stdout(StringIO()) as plan:
        formatted_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [
        columns
        for columns in shuffle_inputs
        if re.search(r"\b(text|turn|versions)#", columns)
    ]


def test_flat_conversation_text_is_shuffled_once(spark):
    assert len(get_text_shuffle_columns(spark, dict.fromkeys(range(5), 2))) == 1


def test_long_conversation_does_not_reshuffle_other_conversations(spark):
    shuffles = get_text_shuffle_columns(spark, {1: 2, None: 2, 3: 257})
    assert sum("conv_id#" in columns for columns in shuffles) == 1
