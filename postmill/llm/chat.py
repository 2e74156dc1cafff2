"""Chat examples by prefix-target expansion.

Every assistant turn becomes one training example: all turns before it are the
context, and only its own text is under the loss. Turns are marked as
``<|im_start|>role\\ntext<|im_end|>\\n``. A control string inside a text can't
close a turn: ``<`` and ``|`` with any number of backslashes between them get
one backslash more, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn, in columns ``conversation``, ``position``
    (1-based, of the example's last turn), ``n_turns`` (of the conversation),
    ``formatted``, ``loss_start`` and ``loss_end`` (code points; the reply lies
    between them).

    A conversation that doesn't end with an assistant turn gets one more
    example, which holds all of it and has nothing under the loss
    (``loss_start`` is null), so that every turn is in the output. Turns are
    ordered by number, then role, then text; repeated rows stay repeated turns.
    A null role or text is empty. Other columns are ignored.
    """
    plain = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    whole = turns.select(F.col(conversation).alias("_conversation"), plain.alias("_turn")).groupBy("_conversation").agg(
        F.sort_array(F.collect_list("_turn")).alias("_turns")
    )
    marked = F.transform(
        "_turns",
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"),
        ),
    )
    n = F.size("_marked")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at("_marked", i)["reply"] | (i == n))
    each = whole.select("_conversation", marked.alias("_marked")).select("*", F.explode(ends).alias("position"))
    before = F.transform(
        F.slice("_marked", F.lit(1), F.col("position") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))
    )
    each = each.withColumn("_last", F.element_at("_marked", F.col("position"))).withColumn(
        "_context", F.concat(F.array_join(before, ""), F.col("_last.head"))
    )
    start = F.when(F.col("_last.reply"), F.length("_context").cast("long"))
    return each.select(
        F.col("_conversation").alias(conversation),
        "position",
        n.alias("n_turns"),
        F.concat("_context", "_last.body", F.lit(END + "\n")).alias("formatted"),
        start.alias("loss_start"),
        (start + F.length("_last.body")).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(pieces, F.lit(2), F.size(pieces))
    role = lambda p: unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(BREAK), F.lit("\n")))
    body = lambda p: p.substr(F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))
    return F.transform(
        parts, lambda p: F.struct(role(p).alias("role"), unescape(F.substring_index(body(p), END, 1)).alias("text"))
    )


def loss_text(formatted: Column, start: Column, end: Column) -> Column:
    """The text under the loss of an example; empty where there is none."""
    return F.coalesce(unescape(formatted.substr((start + 1).cast("int"), (end - start).cast("int"))), F.lit(""))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say when read back: number and digest
    of all turns, length and digest of all trained text in order, and the length
    of all formatted examples."""
    spoken = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    full = F.col("position") == F.col("n_turns")
    read = examples.select(
        conversation,
        F.when(full, F.size(read_turns(F.col("formatted")))).alias("n"),
        F.when(full, F.sha2(F.array_join(spoken, ""), 256)).alias("digest"),
        F.struct("position", loss_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("text")).alias("trained"),
        F.length("formatted").alias("chars"),
    )
    trained = F.array_join(F.transform(F.sort_array("trained"), lambda t: t["text"]), "")
    return (
        read.groupBy(conversation)
        .agg(F.max("n").alias("n"), F.max("digest").alias("digest"), F.collect_list("trained").alias("trained"), F.sum("chars").alias("chars"))
        .select(
            conversation,
            F.col("n").cast("long").alias("n_turns"),
            F.col("digest").alias("turns_sha256"),
            F.length(trained).cast("long").alias("loss_chars"),
            F.sha2(trained, 256).alias("loss_sha256"),
            F.col("chars").alias("formatted_chars"),
        )
    )
