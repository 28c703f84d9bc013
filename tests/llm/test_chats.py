"""Tests for conversation snapshot deduplication and chat formatting. All turns are synthetic."""

import random
import re

import pytest

from feedmill.llm import chats
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture
def turns(spark):
    return lambda rows: spark.createDataFrame(rows, TURN_SCHEMA)


def test_drops_prefix_and_duplicate_conversations(turns):
    rng = random.Random(0)
    choices = [(role, text) for role in ("user", "assistant") for text in ("hi", "ho")]
    logs = [rng.choices(choices, [5, 1, 1, 1], k=rng.randint(1, 6)) for _ in range(150)]
    rows = [
        (n, n + 2 * i, *turn)
        for n, log in enumerate(logs)
        for i, turn in enumerate(log)
    ]
    expected = [
        (conv_id, len(log), logs.count(log))
        for conv_id, log in enumerate(logs)
        if logs.index(log) == conv_id
        and not any(other[: len(log)] == log and other != log for other in logs)
    ]
    assert values(chats.find_maximal_conversations(turns(rows))) == expected


def test_format_chats_marks_assistant_spans(turns, capsys):
    messages = [
        ("user", "Héllo 🙂"),
        ("assistant", "Hi."),
        ("user", "Bye"),
        ("assistant", "Bye!"),
    ]
    rows = [(size, i, *messages[i]) for size in (1, 2, 3, 4) for i in range(size)]
    formatted_df = chats.format_chats(turns(rows), chats.ChatTemplate("[", "] ", "\n"))
    ((conv_id, text, spans),) = values(formatted_df, "conv_id", "text", "trained_spans")
    assert (conv_id, text) == (
        4,
        "[user] Héllo 🙂\n[assistant] Hi.\n[user] Bye\n[assistant] Bye!\n",
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["Hi.\n", "Bye!\n"]
    formatted_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_splits_long_conversation_without_losing_turns(turns):
    rows = [(size, i, "", str(i)) for size in (2500, 3000) for i in range(size)]
    formatted_df = chats.format_chats(turns(rows), chats.ChatTemplate("", "", " "))
    parts = values(formatted_df, "conv_id", "part", "text")
    assert [part[:2] for part in parts] == [(3000, 0), (3000, 1), (3000, 2)]
    assert "".join(text for _, _, text in parts).split() == [*map(str, range(3000))]


def test_handles_edge_case_rows(turns):
    rows = [(1, None, "c", "last"), (1, 0, "b", "tie"), *[(1, 0, "a", "twice")] * 2]
    rows += [(None, 0, None, None), (2, 0, "a", LONG_TEXT), (3, 5, "a", "twice")]
    formatted_df = chats.format_chats(
        with_conflicting_columns(turns(rows)), chats.ChatTemplate("", ":", ";")
    )
    assert values(formatted_df, "conv_id", "part", "n_turns", "text") == [
        (None, 0, 1, "unknown:;"),
        (1, None, 3, "c:last;"),
        (1, 0, 3, "a:twice;b:tie;"),
        (2, 0, 1, f"a:{LONG_TEXT};"),
    ]
    assert values(chats.format_chats(turns([]))) == []
