"""Rebuilds conversations from their event logs and formats them for training.

Chat services log what happened, not what was said in the end: a message is
opened, streamed in pieces, edited, or thrown away and generated again. Events
are brought together by conversation, sorted by their sequence and folded into
one final text per message. The messages are then rendered in order with a
template that marks each turn and its role:

    <|im_start|>user
    How far is it?<|im_end|>

Strings that such templates give a meaning are escaped inside texts with a
backslash, which can be undone. The loss mask covers the assistant's texts.

All of it is Spark SQL functions behind a single shuffle. A finished conversation
is one string, so the events of one conversation meet in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that common chat templates use to mark turns, none of them holding a backslash.
CONTROL = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_REST = "|".join(re.escape(mark[1:]) for mark in CONTROL)
_FIRST = "[" + re.escape("".join(sorted({mark[0] for mark in CONTROL}))) + "]"

#: Events that begin a message's text anew. All others add to it.
RESTARTS = ("message", "edit", "regenerate")
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Puts a backslash behind the first character of every control string, and one more where there were some."""
    return F.regexp_replace(text, rf"({_FIRST})(\\*)(?={_REST})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*)(?={_REST})", "$1$2")


def _header(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(header: Column) -> Column:
    return F.replace(F.replace(unescaped(header), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def final_messages(log: DataFrame) -> DataFrame:
    """conv_id, message, role, text: each message as its events left it.

    ``log`` holds events (conv_id, message, seq, kind, role, text). ``message``
    is any value that orders the messages of a conversation. A ``message`` or
    ``edit`` event sets the text, ``regenerate`` drops it, and any other kind,
    such as ``delta``, adds its text at the end. The role is the first one
    given. An event that was delivered twice counts once, and a null text is
    empty. Null ids and numbers are values like others, and the first in order.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    grouped = log.repartition("conv_id").groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))
    restarts = F.transform("events", lambda e, i: F.when(e.kind.isin(*RESTARTS), i).otherwise(F.lit(0)))
    valid = F.slice("events", F.array_max(restarts) + 1, F.size("events"))
    roles = F.filter(F.col("events.role"), lambda role: role.isNotNull())
    return grouped.select("conv_id", "message", F.get(roles, F.lit(0)).alias("role"), F.array_join(valid["text"], "").alias("text"))


def format_chats(log: DataFrame) -> DataFrame:
    """conv_id, formatted, loss: one row per conversation of an event log (see ``final_messages``).

    ``loss`` lists the spans to train on, the assistant's texts, as start and
    length in bytes of the UTF-8 text. Other columns are ignored; an empty log
    gives no rows.
    """
    before = Window.partitionBy("conv_id").orderBy("message")
    head = F.concat(F.lit(OPEN), _header(F.col("role")), F.lit("\n"))
    turns = final_messages(log).select("conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("size", F.octet_length("head") + F.octet_length("body") + len(CLOSE) + 1)
    turns = turns.withColumn("end", F.sum("size").over(before))
    trained = F.when(F.col("role") == TRAINED_ROLE, F.octet_length("body"))
    start = F.col("end") - len(CLOSE) - 1 - F.octet_length("body")
    turn = F.struct("message", F.concat("head", "body", F.lit(f"{CLOSE}\n")).alias("text"), start.alias("start"), trained.alias("length"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.length.isNotNull()), lambda t: F.struct(t.start.alias("start"), t.length.alias("length")))
    return chats.select("conv_id", F.array_join("turns.text", "").alias("formatted"), spans.alias("loss"))


def read_turns(formatted: str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    turns = F.split(formatted, re.escape(f"{CLOSE}\n"))

    def turn(marked: Column) -> Column:
        header = F.substring_index(marked, "\n", 1)
        role = F.substring(header, F.lit(len(OPEN) + 1), F.char_length(header))
        text = F.substring(marked, F.char_length(header) + 2, F.char_length(marked))
        return F.struct(_role(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, without escapes."""
    data = F.encode(formatted, "UTF-8")
    texts = F.transform(loss, lambda span: unescaped(F.decode(F.substring(data, (span.start + 1).cast("int"), span.length), "UTF-8")))
    return F.array_join(texts, "")


def digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and trained texts, as sizes and SHA-256."""
    parts = F.transform(read_turns("formatted"), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    read = chats.select("conv_id", "formatted", parts.alias("parts"), read_loss("formatted", "loss").alias("trained"))
    return read.select(
        "conv_id",
        F.size("parts").cast("long").alias("n_turns"),
        F.sha2(F.array_join("parts", ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
