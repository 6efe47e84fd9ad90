"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re

import pytest

from carespine.llm.chats import ChatTemplate, format_chats
from carespine.llm.jobs import read_corpus_table, training_chats
from tests.llm.tables import assert_same_rows

PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", after_text=";")


@pytest.fixture
def table_of(spark, folder):
    return lambda turns: read_corpus_table(
        spark, folder(conversations=turns), "conversations"
    )


@pytest.mark.parametrize("turns_per_part", [1_000, 3])
def test_removes_duplicate_and_prefix_conversations(table_of, turns_per_part):
    rng = random.Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(400)]
    turns = [
        (conv_id, position * (1 + conv_id % 2) + conv_id % 5, *message)
        for conv_id, chat in enumerate(chats)
        for position, message in enumerate(chat)
    ]
    turns_df = table_of(turns[::-1] + turns[:99])

    rendered = {}
    for row in sorted(format_chats(turns_df, PLAIN_TEMPLATE, turns_per_part).collect()):
        key = row.conv_id, row.n_copies
        rendered[key] = rendered.get(key, "") + row.text
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    assert rendered == {
        (chats.index(chat), chats.count(chat)): "".join(
            f"[{role}]{text};" for role, text in chat
        )
        for chat in set(chats) - prefixes
    }


@pytest.mark.parametrize("number", [None, 7])
def test_part_size_is_bounded_when_many_turns_share_a_number(
    table_of, as_if_huge, number
):
    texts = [f"line {n}" for n in range(250)]
    turns = [
        (conv_id, number, "user", text) for conv_id in (1, 2) for text in texts * 2
    ]
    turns_df = table_of([*turns, (2, 8, "assistant", "done"), (3, 0, "user", "hello")])
    *parts, other = sorted(
        format_chats(turns_df, PLAIN_TEMPLATE, turns_per_part=100).collect()
    )
    assert [tuple(part[:3]) for part in parts] == [(2, 0, 100), (2, 1, 100), (2, 2, 51)]
    *user_turns, assistant_turn, _ = "".join(part.text for part in parts).split(";")
    assert sorted(user_turns) == sorted(f"[user]{text}" for text in texts)
    assert (assistant_turn, other.text) == ("[assistant]done", "[user]hello;")


def test_turns_numbered_by_timestamp_stay_in_one_part(table_of):
    turns = [
        (1, 1_700_000_000 + 5_000 * n, "user", text) for n, text in enumerate("abc")
    ]
    result = format_chats(table_of(turns), PLAIN_TEMPLATE)
    assert_same_rows(result, [(1, 0, 3, 1, "[user]a;[user]b;[user]c;")])


def test_spans_cover_assistant_text_and_plan_has_no_python_udfs(spark, folder, capsys):
    turns = [
        ("user", "Hi 𠮷"),
        ("assistant", "Hello\nthere"),
        ("user", "?"),
        ("assistant", "!"),
    ]
    result = training_chats(
        spark, folder(conversations=[(7, n, *t) for n, t in enumerate(turns)])
    )
    (chat,) = result.collect()
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [chat.text[start:end] for start, end in chat.learned_spans] == [
        "Hello\nthere",
        "!",
    ]
    result.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_handles_edge_case_turns(spark, folder, table_of):
    long_text = "x" * 1_000_000
    turns = [
        (1, 0, None, None),
        (1, None, "user", long_text),
        (None, 0, "user", "nobody's"),
    ]
    turns += [(2, 0, "user", "tie"), (2, 0, "bot", "tie")]
    turns += [(3, 5, "bot", "tie"), (3, 5, "user", "tie")]
    result = format_chats(table_of(turns), PLAIN_TEMPLATE)
    assert_same_rows(result, [(1, 0, 2, 1), (2, 0, 2, 2)])
    assert result.where("conv_id = 1").first().text == f"[user]{long_text};[unknown];"
    assert training_chats(spark, folder(conversations=[])).isEmpty()
