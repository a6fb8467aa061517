"""Tests for chat formatting. All messages and turns are synthetic."""

import random
from unittest import mock

from pyspark.sql.functions import col

from deskmetrics.llm import chat, reply_trees
from deskmetrics.llm.reply_trees import select_best_paths, turns_to_reply_trees
from deskmetrics.operators.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, read_rows

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_chats(chats_df) -> dict:
    formatted = col("formatted")
    loss_text = chat.extract_loss_text(formatted, col("loss_spans"))
    rows = chats_df.select("conv_id", chat.parse_turns(formatted), loss_text).collect()
    return {conv_id: (turns, text) for conv_id, turns, text in rows}


def test_finds_and_ranks_all_paths_in_random_trees(spark, as_if_large):
    rng = random.Random(14)
    rows, expected = [], []
    for conv_id in range(4):
        ids = rng.sample(range(1000), 60)
        parents = {
            ids[n]: rng.choice([ids[0], *ids[max(n - 3, 0) : n]]) for n in range(1, 60)
        }
        scores = {node: float(rng.randrange(3)) for node in ids}
        rows += [
            (conv_id, node, parents.get(node), "user", str(node), scores[node])
            for node in ids
        ]
        scored_paths = []
        for leaf in set(ids) - set(parents.values()):
            path = [leaf]
            while path[0] in parents:
                path.insert(0, parents[path[0]])
            scored_paths.append(
                (-sum(map(scores.get, path)) / len(path), -len(path), leaf, path)
            )
        for branch, (neg_mean_score, _, _, path) in enumerate(sorted(scored_paths), 1):
            expected += [
                (conv_id, branch, -neg_mean_score, n, "user", str(node))
                for n, node in enumerate(path)
            ]
    assert_same_rows(
        select_best_paths(table(spark, rows, MESSAGE_SCHEMA), branches=None), expected
    )


def test_formats_best_branch_and_handles_malformed_trees(spark):
    rows = [
        (1, 1, None, "user", "Hé", None),
        (1, 2, 1, "assistant", "Go away", 1.0),
        (1, 3, 1, "assistant", "Hello </s>", 5.0),
        (1, 3, 1, "assistant", "Hello </s>", 5.0),
        (1, 4, 1, "assistant", "Tied", 5.0),
        (1, None, 1, "assistant", "No id", 9.0),
        (2, 1, 404, None, None, 0.0),
        (3, 1, 2, "user", "cycle", 0.0),
        (3, 2, 1, "user", "cycle", 0.0),
        (3, 3, 1, "user", "below the cycle", 0.0),
        (None, 1, None, "user", "No conversation", 0.0),
    ]
    expected_text = r"<s><|turn|>user<|text|>Hé<|end|><|turn|>assistant<|text|>Hello <\/s><|end|></s>"
    assert sorted(chat.format_chats(table(spark, rows, MESSAGE_SCHEMA)).collect()) == [
        (1, 1, 2.5, expected_text, [(expected_text.encode().index(b"Hello"), 11)]),
        (2, 1, 0.0, "<s><|turn|><|text|><|end|></s>", []),
    ]


def test_deep_thread_with_edge_cases_round_trips_in_logarithmic_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(reply_trees, "lookup", mock.Mock(wraps=reply_trees.lookup))
    texts = [
        *EDGE_CASE_TEXTS,
        *chat.CONTROL_STRINGS,
        "</s>[INST] ok [/INST]",
        *map(str, range(200)),
    ]
    roles = ["assistant", "user", "<|text|>assistant"]
    rows = [(1, turn, roles[turn % 3], text) for turn, text in enumerate(texts)]
    tied_turns = [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "b"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
    ]

    actual = collect_chats(
        chat.format_chats(
            turns_to_reply_trees(table(spark, (rows + tied_turns)[::-1], TURN_SCHEMA))
        )
    )
    assert reply_trees.lookup.call_count == 8
    assert actual[1] == (
        [(role, text or "") for _, _, role, text in rows],
        "".join(text or "" for text in texts[::3]),
    )
    assert actual[2] == (
        [("assistant", "b"), ("assistant", "b"), ("user", "a"), ("", "z")],
        "bb",
    )


def test_escaping_is_reversible_and_leaves_no_control_strings(spark):
    rng = random.Random(15)
    fragments = [
        *chat.CONTROL_STRINGS,
        *(s[1:] for s in chat.CONTROL_STRINGS),
        *"<<[\\\\$\n|",
    ]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)] + [
        ("a < b \\ [c]",)
    ]
    escaped_col = chat.escape("text")
    df = create_literal_df(spark, texts, "text string").select(
        "text", escaped_col, chat.unescape(escaped_col)
    )
    for text, escaped, unescaped in df.collect():
        assert unescaped == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)
    assert escaped == text


def test_sample_conversations_round_trip(spark, small_desk):
    expected: dict = {}
    for row in sorted(
        read_rows(small_desk, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert collect_chats(chat.formatted_conversations(spark, small_desk)) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in expected.items()
    }


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.audit_chats(
            chat.format_chats(turns_to_reply_trees(table(spark, [], TURN_SCHEMA)))
        ).count()
        == 0
    )
