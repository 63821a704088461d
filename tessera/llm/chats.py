"""Turn conversations into training examples, one for every assistant reply.

Each example has all preceding turns as context and trains on its one reply. In the
formatted text a turn is ``<|turn|>role<|text|>text<|end|>``. Control strings inside roles
and texts, of this template and of other common ones, are broken by a backslash, and
backslashes are doubled, so formatted text always reads back to the same turns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escaped(text: Column) -> Column:
    """``text`` with every control string broken up."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROL,
                  F.replace(text, F.lit("\\"), F.lit("\\\\")))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), reversed(CONTROL), text),
                     F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(``conv_id``, example, context, reply, closing) from rows of single turns.

    ``context + reply + closing`` is formatted text; only ``reply`` is trained on. Examples
    count from 0. Turns after the last reply, or a conversation without any, come as one
    more row whose ``reply`` is null and whose ``context`` is the whole conversation.

    Turns are taken in order of ``turn`` (null first); those that tie, repeated rows
    included, all stay, in order of role and text. Null roles and texts are empty. Rows
    without a conversation id form one conversation. Other columns are ignored.
    """
    none = F.lit("")
    ordered = turns.groupBy(F.col(conv_id).alias(conv_id)).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), none).alias("role"),
        F.coalesce(F.col(text), none).alias("text")))).alias("turns"))
    parts = ordered.select(conv_id, F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("trained"),
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
        escaped(t["text"]).alias("text"))).alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")),
                      lambda i: F.get("turns", i - 1)["trained"] | (i == F.size("turns")))
    whole = lambda ts: F.array_join(F.transform(ts, lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    last = F.get("turns", F.col("place") - 1)
    before = whole(F.slice("turns", F.lit(1), F.col("place") - 1))
    return parts.select(conv_id, "turns", F.posexplode(places).alias("example", "place")).select(
        conv_id, "example",
        F.when(last["trained"], F.concat(before, last["head"])).otherwise(whole(F.slice("turns", F.lit(1), F.col("place")))).alias("context"),
        F.when(last["trained"], last["text"]).alias("reply"),
        F.when(last["trained"], F.lit(END)).otherwise(none).alias("closing"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda p: F.struct(
        unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    ``turns_sha256`` digests role, line feed, text and line feed of every turn,
    ``loss_sha256`` all replies that examples train on, one after the other.
    """
    examples = reply_examples(turns)
    found = examples.groupBy("conv_id").agg(
        F.max_by(F.concat("context", F.coalesce("reply", F.lit("")), "closing"), "example").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"))
    told = found.select("conv_id", read_back(F.col("formatted")).alias("turns"), F.length("formatted").alias("chars"),
                        F.array_join(F.transform("replies", lambda r: unescaped(r["reply"])), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))
