"""Tests for reply trees and the chat template. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from nearvote.llm import jobs
from nearvote.llm.chat_template import (
    CONTROL_TOKENS,
    escape,
    extract_loss_text,
    parse,
    render,
)
from nearvote.llm.reply_trees import format_branches
from nearvote.workspace import create_small_df

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_template_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    turns = [
        ("system", "Be kind."),
        ("user", "[1] <b>"),
        ("assistant", "🚀</s>"),
        ("tool", "7"),
    ]
    chats = create_small_df(
        spark, [(turns,)], "turns array<struct<role string, text string>>"
    )
    chat = chats.select(render(F.col("turns"))).first()[0]
    assert (
        chat.formatted
        == r"<s>[SYS]Be kind.[/SYS][INST][1] <b>[/INST][ANSWER]🚀<\/s></s>[ROLE]tool[/ROLE]7[/TURN]"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_mask] == [r"🚀<\/s>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "\r",
        "﻿",
        "$1",
        "🚀",
        "a",
    ]

    def generate_string():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            [
                (
                    rng.choice(["user", "assistant", generate_string()]),
                    generate_string(),
                )
                for _ in range(n % 6)
            ],
        )
        for n in range(500)
    ]
    chats = create_small_df(
        spark, rows, "turns array<struct<role string, text string>>"
    )
    chats = chats.select("turns", render(F.col("turns")).alias("chat")).select(
        "turns", "chat.*"
    )
    escaped = F.transform("turns.text", lambda text: escape(text))
    parsed_df = chats.select(
        "turns",
        parse(chats.formatted),
        extract_loss_text(chats.formatted, chats.loss_mask),
        escaped,
    )
    for turns, parsed, loss_text, escaped_texts in parsed_df.collect():
        assert parsed == turns and loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert not any(
            token in text for token in CONTROL_TOKENS for text in escaped_texts
        )


def test_branches_match_brute_force(spark):
    rng = random.Random(0)
    parents = [
        None,
        *(
            rng.choice([0, rng.randrange(node), node - 1, node - 1])
            for node in range(1, 120)
        ),
    ]
    scores = [rng.choice([None, 0.0, 1.0, 2.0]) for _ in parents]
    rows = [
        (1, node, parents[node], "user", str(node), scores[node]) for node in range(120)
    ]

    def get_path(node):
        return [] if node is None else [*get_path(parents[node]), node]

    def rank_key(nodes):
        non_null_scores = [scores[node] for node in nodes if scores[node] is not None]
        return (
            -sum(non_null_scores) / len(non_null_scores) if non_null_scores else 1,
            -len(nodes),
            nodes[-1],
        )

    expected = sorted(
        (get_path(node) for node in range(120) if node not in parents), key=rank_key
    )[:30]
    chats = format_branches(create_small_df(spark, rows, MESSAGE_SCHEMA), branches=30)
    actual = sorted(
        chats.select(
            "rank", parse(chats.formatted)["text"].cast("array<int>")
        ).collect()
    )
    assert actual == list(enumerate(expected, start=1))


def test_malformed_trees(spark):
    rows = [
        *[
            (None, 1, None, None, None, None),
            (None, 2, 1, "user", "in no conversation", float("nan")),
        ],
        *[
            (1, 1, 99, "user", "orphan", 0.0),
            (1, 2, 1, "user", "worse", 1.0),
            *[(1, 2, 1, "user", "better", 3.0)] * 2,
        ],
        *[
            (2, 1, 2, "user", "a", None),
            (2, 2, 1, "user", "b", None),
            (2, 3, 2, "user", "c", None),
        ],
        *[
            (3, 1, 1, "user", "its own parent", 1.0),
            (4, None, None, "user", "x" * 200_000, 1.0),
        ],
    ]
    messages = create_small_df(spark, rows, MESSAGE_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("node", "leaf", "rank")}
    )
    chats = format_branches(messages, branches=5)
    actual = chats.select(
        "conv_id", F.struct("score", parse(chats.formatted)["text"])
    ).collect()
    assert len(actual) == 4 and dict(actual) == {
        None: (None, ["", "in no conversation"]),
        1: (1.5, ["orphan", "better"]),
        2: (None, ["a", "b", "c"]),
        4: (1.0, ["x" * 200_000]),
    }
    assert format_branches(messages.limit(0)).isEmpty()


def test_digests_follow_turn_order_with_duplicates_gaps_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "é"),
        (1, 7, "assistant", "é"),
        (1, -2, None, None),
    ]
    row = jobs.chat_digests(create_small_df(spark, rows, TURN_SCHEMA)).first()
    texts = ["\n\nassistant\né\nassistant\né\nuser\nlast\n", "éé"]
    assert [row.turns_sha256, row.loss_sha256] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
    assert (row.n_turns, row.loss_chars) == (4, 2)
