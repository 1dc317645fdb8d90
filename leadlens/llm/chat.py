"""Chat transcripts for training, rebuilt from event logs.

A chat service logs what happens: streamed pieces of an answer, edits, answers
generated anew.  The log is partitioned by conversation and sorted by sequence number,
each message's events are folded into its final text, and the messages are rendered in
one template with a mark on what a model is to learn.  Everything runs inside Spark's
expressions, with one shuffle by conversation.

A rendered turn is ``### role ###``, a line end, the text and ``</turn>`` with a line
end.  Inside roles and texts a backslash is doubled, and one is put into every ``###``
and ``</turn>``, so that these control strings never stand in a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", " ###\n", "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back exactly."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.regexp_replace(text, "#(?=##)", r"#\\"), "<(?=/turn>)", r"<\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: what each message of an event log ended as.

    ``events`` has ``conv_id, seq, turn, kind, role, text``.  In the order of ``seq``, a
    ``delta`` adds its text to the message ``turn``, an ``edit`` replaces all of it, and a
    ``regenerate`` starts it anew from its own text.  The role is the last one given.
    Null texts are empty, a null or unknown kind counts as ``delta``, and null numbers
    come first.  Events of equal ``seq`` are taken in the order of their other columns, and
    repeated rows count each time.  Other columns are ignored.
    """
    logged = events.repartition("conv_id").select("conv_id", "turn", F.struct(
        "seq", F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("anew"), "role",
        F.coalesce("text", F.lit("")).alias("text")).alias("event"))
    folded = logged.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list("event")).alias("events"))
    back = F.array_position(F.reverse(F.transform("events", lambda e: e.anew)), True).cast("int")  # 0: never anew
    given = F.filter("events", lambda e: e.role.isNotNull())
    told = F.slice("events", F.when(back > 0, -back).otherwise(1), F.array_size("events"))
    return folded.select("conv_id", "turn", F.try_element_at(given, F.lit(-1)).role.alias("role"),
                         F.array_join(F.transform(told, lambda e: e.text), "").alias("text"))


def rendered(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id, segments``: every conversation's transcript as consecutive pieces ``(text, loss)``.

    The pieces' texts joined are the transcript; ``loss`` marks the texts of the role
    ``learned``, which a model is trained on.  ``messages`` has ``conv_id, turn, role, text``
    and is rendered in the order of ``turn``, null first, then role and text.  Null roles and
    texts are empty.  Rows without a ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), escaped(t.role), F.lit(BETWEEN)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(t.text).alias("text"), (t.role == learned).alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss"))))).alias("segments"))


def transcript(segments: Column) -> Column:
    """The whole text of a rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def turns_of(text: Column) -> Column:
    """The ``(role, text)`` pairs that a transcript was rendered from."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, BETWEEN, 1)
        return F.struct(unescaped(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"),
                        unescaped(F.substr(piece, F.length(role) + len(BETWEEN) + 1)).alias("text"))
    pieces = F.split(text, CLOSE)
    return F.transform(F.slice(pieces, F.lit(1), F.array_size(pieces) - 1), turn)


def transcript_summary(conversations: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, all read back from ``segments``.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the digests are of role, line end, text, line end of every turn, and of all learned text.
    """
    read = conversations.select("conv_id", transcript(F.col("segments")).alias("text"), F.array_join(F.transform(
        F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text)), "").alias("learned"))
    read = read.select("conv_id", "learned", F.length("text").alias("chars"), turns_of(F.col("text")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.array_size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
