"""Rebuild conversations from their event logs and render them as training text.

An event adds to, replaces or restarts the text of one turn.  Per turn the
events are folded in order of their sequence number; the turns of a
conversation are then joined under a template whose control strings cannot
occur in a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
#: The start of a control string, of this template or of other common ones, and backslashes inside it.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put one backslash more after the first character of each control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: the final message of each turn.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and
    ``text``.  A ``delta`` is added to the text; an ``edit`` or ``regenerate``
    replaces all before it.  Events of the same ``seq`` count in order of kind
    and text; null texts are empty.  The role is the first event's.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    places = F.sequence(F.lit(1), F.size("log"))
    restarts = F.filter(places, lambda i: F.element_at("log", i)["kind"].isin("edit", "regenerate"))
    first = F.coalesce(F.array_max(restarts), F.lit(1))
    return (
        events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
        .select(
            "conv_id", "turn", F.element_at("log", 1)["role"].alias("role"),
            F.array_join(F.transform(F.slice("log", first, F.size("log")), lambda e: e["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted)``: each conversation's turns in order, as one text."""
    turn = F.concat(F.lit(START), escape("role"), F.lit(MIDDLE), escape("text"), F.lit(END))
    return (
        messages.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", turn.alias("formatted")))).alias("turns"))
        .select("conv_id", F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("formatted"))
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """``rendered`` with ``turns``, an array of ``(role, text)`` parsed from ``formatted``."""
    quoted = lambda mark: mark.replace("|", "[|]")
    parts = F.filter(F.split("formatted", quoted(END) + "(?=<[|]turn[|]>|$)"), lambda part: part != "")
    pair = lambda part: F.split(F.substr(part, F.lit(len(START) + 1)), quoted(MIDDLE), 2)
    turns = F.transform(parts, lambda part: F.struct(
        unescape(pair(part)[0]).alias("role"), unescape(pair(part)[1]).alias("text")
    ))
    return rendered.withColumn("turns", turns)


def digest(rendered: DataFrame) -> DataFrame:
    """Turns and trained text (the assistant's) of each rendered conversation, read back and hashed."""
    back = read_back(rendered)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), ""
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
