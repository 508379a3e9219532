"""Conversations from event logs, rendered as training text with a loss mask.

A turn is rendered as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Control strings inside roles and texts get a
backslash after their first character (one more if they have some already),
so no text can open or close a turn and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
#: Turn marks of this template and of other common ones.
CONTROL = r"(\|(?:im_start|im_end|nl)\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of event logs.

    Reads ``conv_id, message`` (place in the conversation), ``seq`` (order of
    events), ``event, role, text``.  ``message``, ``edit`` and ``regenerate``
    set the text anew, and ``delta`` adds to what came before.  Null texts
    count as empty; the last role given holds.  An event that was logged twice
    counts once.  Where different events share a ``seq``, deltas come last and
    equal kinds in the order of their texts; a null ``seq`` is before all others.
    """
    delta = F.col("event").eqNullSafe("delta")
    log = events.select("conv_id", "message", "role", delta.alias("_delta"), F.struct(
        "seq", delta.alias("delta"), F.coalesce("text", F.lit("")).alias("text")).alias("_at"))
    fresh = F.max(F.when(~F.col("_delta"), F.col("_at"))).over(Window.partitionBy("conv_id", "message"))
    live = log.withColumn("_from", fresh)
    pieces = F.sort_array(F.collect_set(F.when(F.col("_from").isNull() | (F.col("_at") >= F.col("_from")), F.col("_at"))))
    return live.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("role").isNotNull(), F.struct("_at", "role")))["role"].alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def log_of_rows(rows: DataFrame) -> DataFrame:
    """Event log of a table that holds finished messages ``(conv_id, turn, role, text)``.

    Every row is a message of its own, in the order of ``turn`` (null first),
    role and text; repeated rows stay repeated.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", place.alias("message"), F.lit(0).alias("seq"), F.lit("message").alias("event"),
                       "role", "text")


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and the ``mask`` of its turns.

    The mask holds, for each turn, where the turn and its text begin in
    ``formatted`` (in characters from 0), the text's length, and whether the
    loss covers it, as it does for the role ``learn``.
    """
    role, body = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    turns = messages.select("conv_id", "message", head.alias("head"), body.alias("body"),
                            (role == learn).alias("loss"))
    turns = turns.withColumn("size", (F.length("head") + F.length("body") + len(END)).cast("long"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0).cast("long")))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "begin", "head", "body", "loss"))).alias("turns"))
    return listed.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            t["begin"].alias("begin"), (t["begin"] + F.length(t["head"])).alias("text_begin"),
            F.length(t["body"]).alias("length"), t["loss"].alias("loss"))).alias("mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Turns and masked texts recovered from ``formatted`` and ``mask``.

    Adds ``turns`` (an array of role and text) and ``learned`` (the texts
    under the loss, in order).  Each turn is cut from its own part of the
    text, so long conversations take linear time.
    """
    parts = F.split("formatted", r"<\|im_end\|>\n")
    cut = rendered.withColumn("_parts", F.slice(parts, 1, F.size("mask")))
    line = lambda part: F.instr(part, "\n")
    turn = lambda part: F.struct(
        unescape(F.replace(F.substring(part, F.lit(len(START) + 1), line(part) - len(START) - 1),
                           F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(part, line(part) + 1, F.length(part))).alias("text"))
    masked = F.filter(F.zip_with("_parts", "mask", lambda part, m: F.when(m["loss"], unescape(F.substring(
        part, (m["text_begin"] - m["begin"] + 1).cast("int"), m["length"])))), lambda x: x.isNotNull())
    return cut.withColumns({"turns": F.transform("_parts", turn), "learned": masked}).drop("_parts")


def digests(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`read_back` recovers."""
    back = read_back(rendered)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
