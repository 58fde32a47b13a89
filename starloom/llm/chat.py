"""Rebuild conversations from their event logs and render them for training.

A message may arrive in pieces: streamed deltas, later edits, and regenerations that
start it anew. Events are folded to final messages, and the messages of a
conversation are rendered to one string with marks that no text can imitate. All of
it is grouping, windows and expressions over columns.

In the rendered string a turn is ``<|turn|>role<|text|>text<|end|>`` and a line
break. Inside roles and texts ``<|`` becomes ``<\\|``, and one more backslash is added
where there are some already, so that the original can always be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def whole_messages(turns: DataFrame) -> DataFrame:
    """Event log of messages that arrived complete: one event for each row of conv_id, turn, role and text."""
    return turns.select(
        "conv_id", "turn", F.monotonically_increasing_id().alias("message"), F.lit(0).cast("bigint").alias("seq"),
        F.lit("message").alias("kind"), "role", "text",
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Fold an event log to final messages: conv_id, turn, message, role and text.

    Events of a message are taken by ``seq``. ``message`` and ``edit`` events carry its whole
    text, ``regenerate`` clears it, ``delta`` appends. What counts is the last event that is no
    delta and the deltas after it; ties in seq are taken in the order of kind and text. A null
    text is empty; turn and role are those of the last event that has them.
    """
    step = F.struct(
        "seq", (F.col("kind") != "regenerate").alias("written"), F.col("kind"), F.coalesce("text", F.lit("")).alias("text")
    )
    starts = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    folded = events.groupBy("conv_id", "message").agg(
        F.max_by("turn", F.when(F.col("turn").isNotNull(), F.col("seq"))).alias("turn"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        starts.alias("start"), F.sort_array(F.collect_list(step)).alias("steps"),
    )
    last = F.element_at(F.filter("steps", lambda e: (e["kind"] != "delta") & (e["seq"] == F.col("start"))), -1)
    deltas = F.filter(
        "steps", lambda e: (e["kind"] == "delta") & (F.col("start").isNull() | (e["seq"] > F.col("start")))
    )
    opening = F.when(F.col("start").isNull(), F.lit("")).otherwise(F.when(last["written"], last["text"]).otherwise(""))
    text = F.concat(opening, F.array_join(F.transform(deltas, lambda e: e["text"]), ""))
    return folded.select("conv_id", "turn", "message", "role", text.alias("text"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """Render each conversation's messages by turn.

    Returns conv_id, ``formatted`` and ``loss_spans``: start and end (exclusive), in characters of
    the formatted string, of the assistant's texts, which a model learns to write. Every message is
    rendered; those with the same turn follow each other by role and text, those without one come first.
    """
    role, text = escape(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    parts = messages.select(
        "conv_id", "turn", "role", "text", F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("head") + F.length("body") + len(END)
    placed = parts.select(
        "conv_id", "role", F.row_number().over(in_order).alias("number"),
        F.concat("head", "body", F.lit(END)).alias("part"),
        (F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
        F.length("body").alias("length"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
        ).alias("loss_spans"),
    )
    return whole.select("conv_id", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of structs with role and text."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        cut = F.split(F.substring(part, len(TURN) + 1, 1 << 30), r"<\|text\|>", 2)
        return F.struct(unescape(cut[0]).alias("role"), unescape(cut[1]).alias("text"))

    return F.transform(parts, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    spans = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(spans, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render all conversations of a table with conv_id, turn, role and text, read them back, and summarise what was read."""
    rendered = render_conversations(fold_events(whole_messages(turns)))
    read = rendered.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
