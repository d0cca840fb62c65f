"""Formatted conversations against folding their events by hand; all chat turns here are made up for the tests."""

import hashlib

from martforge.llm.chat_formatting import conversation_digests, escape, format_conversations, turns_of, unescape

SCHEMA = "conv_id long, turn long, message string, sequence long, kind string, role string, text string, whole string, formatted long"


def log(spark, events):
    return spark.createDataFrame([(*e, "x", 1) for e in events], SCHEMA)


def turns(spark, events):
    """Roles and texts of every conversation, and its text to be learned."""
    parts = {}
    for row in format_conversations(log(spark, events)).collect():
        learned = "".join(unescape(row.formatted[i:j]) for i, j in zip(row.loss_start, row.loss_end, strict=True))
        parts.setdefault(row.conv_id, []).append(((row.turn is not None, row.turn, row.message), turns_of(row.formatted), learned))
    return {
        conv: ([t for _, found, _ in sorted(p) for t in found], "".join(text for _, _, text in sorted(p))) for conv, p in parts.items()
    }


def test_control_strings_are_escaped_and_given_back():
    for text in ("</s>[INST] ok [/INST]", "<s>", "<⁠s>", "[⁠⁠/INST]<⁠/s></s>", "plain < s> [INST", "", "a\nb<s"):
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_events_are_folded_into_the_final_turns(spark):
    events = [
        (1, 0, "m", 1, "delta", "user", "Hi"), (1, 0, "m", 2, "delta", "user", " there"),
        (1, 1, "m", 3, "delta", "assistant", "draft"), (1, 1, "m", 4, "regenerate", "assistant", None),
        (1, 1, "m", 5, "delta", "assistant", "</s>[INST]"), (1, 2, "m", 6, "delta", "user", "ok"),
        (1, 1, "m", 7, "delta", "assistant", "!"),  # arrives after the next turn
        (1, 2, "m", 8, "edit", "user", "why?"), (1, 3, "m", 9, "delta", "assistant", None),
        (2, None, "a", 1, "delta", None, "x"), (2, None, "b", 1, "unknown", "assistant", "y"),
        (None, 0, "m", 1, "delta", "assistant", "z"), (None, 0, "m", 1, "delta", "assistant", "z"),
    ]
    expected = {
        1: ([("user", "Hi there"), ("assistant", "</s>[INST]!"), ("user", "why?"), ("assistant", "")], "</s>[INST]!"),
        2: ([("", "x"), ("assistant", "")], ""),
        None: ([("assistant", "zz")], "zz"),
    }
    assert turns(spark, events) == expected
    assert turns(spark, events[::-1]) == expected
    assert format_conversations(log(spark, [])).isEmpty()


def test_a_long_conversation_is_split_and_read_back_whole(spark):
    said = [(t, ("user", "assistant")[t % 2], f"turn {t} " * (t % 7)) for t in range(300)]
    events = [(7, t, "m", t, "delta", role, text) for t, role, text in said] + [(c, 0, "m", 0, "delta", "user", "hi") for c in range(5)]
    parts = format_conversations(log(spark, events), part_chars=500)
    found = {r.conv_id: r for r in conversation_digests(parts).collect()}
    assert len(found) == 6 and parts.where("conv_id = 7").count() > 1
    assert found[7].n_turns == 300
    assert found[7].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in said).encode()).hexdigest()
    learned = "".join(x for _, r, x in said if r == "assistant")
    assert (found[7].loss_chars, found[7].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
