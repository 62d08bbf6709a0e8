"""Conversations are rebuilt from events and can be read back from their formatted text. All chats are made up for the test."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from racelake.llm import chat

LOG = "conv_id long, message long, seq long, kind string, role string, text string"


@pytest.fixture(scope="module")
def formatted(spark):
    def run(events):
        chats = chat.format_chats(spark.createDataFrame(events, LOG).repartition(3))
        rows = chats.select("*", chat.read_turns("formatted").alias("turns"), chat.read_loss("formatted", "loss").alias("trained"))
        return {r.conv_id: (r.formatted, [tuple(t) for t in r.turns], r.trained) for r in rows.collect()}

    return run


def test_events_fold_into_the_final_messages(formatted):
    events = [
        (1, 0, 0, "message", "user", "How fra?"),
        (1, 0, 5, "edit", None, "How far?"),
        (1, 1, 1, "message", "assistant", "About"),
        (1, 1, 2, "delta", None, " two"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Three "),
        (1, 1, 7, "delta", None, "miles."),
        (1, 1, 7, "delta", None, "miles."),  # delivered twice
        (2, 9, 1, "delta", None, "no opening event"),
    ]
    got = formatted(events[::-1])
    assert got[1] == (
        "<|im_start|>user\nHow far?<|im_end|>\n<|im_start|>assistant\nThree miles.<|im_end|>\n",
        [("user", "How far?"), ("assistant", "Three miles.")],
        "Three miles.",
    )
    assert got[2][1:] == ([("", "no opening event")], "")


PIECES = [*chat.CONTROL, "\\", "\n", "<", "[", "|", "%0A", "%25", "é", "😀", "a ", "im_end|>", "s>", "INST]"]
TEXTS = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))


@settings(max_examples=8, deadline=None)
@given(chats=st.lists(st.lists(st.tuples(st.one_of(TEXTS, st.just("assistant")), TEXTS), min_size=1, max_size=5), min_size=40, max_size=60))
def test_any_roles_and_texts_can_be_read_back(formatted, chats):
    events = [(c, m, 0, "message", *turn) for c, turns in enumerate(chats) for m, turn in enumerate(turns)]
    got = formatted(events)
    for c, turns in enumerate(chats):
        text, read, trained = got[c]
        assert read == [(role or "", said or "") for role, said in turns]
        assert trained == "".join(said or "" for role, said in turns if role == "assistant")
        assert text.count(chat.OPEN) == text.count(chat.CLOSE) == len(turns)
        assert not any(mark in text for mark in chat.CONTROL[2:])


def test_digests_and_odd_tables(spark):
    events = [(None, None, None, None, None, None), (3, 1, 0, "message", "assistant", "x" * 300_000), (3, 2, 0, "message", "user", "")]
    log = spark.createDataFrame(events, LOG).withColumn("formatted", F.lit("a clashing name"))
    got = {r.conv_id: r for r in chat.digests(chat.format_chats(log)).collect()}
    assert got[None].n_turns == 1 and got[None].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert got[3].n_turns == 2 and got[3].loss_chars == 300_000
    assert got[3].turns_sha256 == hashlib.sha256(b"assistant\n" + b"x" * 300_000 + b"\nuser\n\n").hexdigest()
    assert got[3].loss_sha256 == hashlib.sha256(b"x" * 300_000).hexdigest()
    assert chat.format_chats(log.limit(0)).count() == 0
