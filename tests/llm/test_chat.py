"""All chat turns in this file are synthetic test data."""

from itertools import groupby
from random import Random

from lingomart.llm import queries
from lingomart.llm.chat import ChatTemplate, format_chats
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support.tables import to_dicts, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_deduplicate(turns):
    chats = {
        i: [turn[2:] for turn in group]
        for i, group in groupby(sorted(turns), lambda t: t[0])
    }
    for conv_id, chat in chats.items():
        prefix_matches = (i for i, other in chats.items() if other[: len(chat)] == chat)
        if not any(len(chats[i]) > len(chat) or i < conv_id for i in prefix_matches):
            yield conv_id, "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
            )


def test_query_matches_brute_force(spark, sample):
    turns = to_sorted_tuples(
        sample.rows("conversations"), "conv_id", "turn", "role", "text"
    )
    rendered_df = queries.rendered_conversations(spark, sample.path)
    assert to_sorted_tuples(rendered_df, "conv_id", "text") == list(
        brute_force_deduplicate(turns)
    )
    assert not uses_python_udf(rendered_df)


def test_deduplicates_prefixes_across_parts_regardless_of_turn_numbers(spark):
    rng = Random(4)
    turns = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["", "yes"]))
        for conv_id in range(300)
        for turn in rng.sample(range(-3, 12), rng.randint(1, 5))
    ]
    rendered_df = format_chats(table(spark, TURNS_SCHEMA, turns), turns_per_part=3)
    parts = to_sorted_tuples(rendered_df, "conv_id", "part", "text")
    chats = [
        (i, "".join(row[2] for row in rows))
        for i, rows in groupby(parts, lambda p: p[0])
    ]
    assert chats == list(brute_force_deduplicate(turns))
    assert len(chats) < 200 < len(parts)


def test_renders_text_and_trained_spans_for_edge_cases(spark):
    long_text = "x" * 1_000_000
    turns = [
        *[(1, 0, "user", "hi 🦀"), (1, 1, "bot", "hello"), (1, 1, "bot", "hello")],
        *[(2, 0, "user", "hi 🦀")],
        *[(3, None, None, None), (3, 0, "user", "b"), (3, 0, "bot", "")],
        *[(4, 0, "user", long_text + "a"), (5, 0, "user", long_text + "b")],
        *[(None, 0, "user", "nobody's")],
    ]
    turns_df = with_conflicting_columns(
        table(spark, TURNS_SCHEMA, turns), "part", "digest", "position"
    )
    actual = to_dicts(
        format_chats(turns_df, ChatTemplate("[", "]", ";", trained_roles=("bot",)))
    )
    assert to_sorted_tuples(actual, "conv_id", "n_turns", "text", "trained_spans") == [
        (1, 2, "[user]hi 🦀;[bot]hello;", [{"start": 16, "end": 22}]),
        (3, 3, "[unknown];[bot];[user]b;", [{"start": 15, "end": 16}]),
        (4, 1, f"[user]{long_text}a;", []),
        (5, 1, f"[user]{long_text}b;", []),
    ]


def test_empty_table(spark):
    assert format_chats(table(spark, TURNS_SCHEMA, [])).isEmpty()
