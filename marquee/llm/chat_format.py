"""Chat formatting with Spark expressions.

Each conversation's turns are sorted, adjacent turns of one role become one
block, and blocks are joined into one training text:
``[INST] user [/INST]``, ``<s> assistant </s>`` and ``[ROLE name] other [/ROLE]``.
``[NEXT]`` separates merged turns.  A control string inside a text gets one
more ``~`` after its bracket, so reading back is exact.

Null texts and roles count as empty strings, null turns sort first, equal turn
numbers sort by role and text, and rows without a conversation id form one
conversation.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(?=/?(?:s>|INST\]|ROLE[ \]]|NEXT\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]~*){CONTROL}", "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]~*)~{CONTROL}", "$1")


def format_conversations(turns: DataFrame, assistant: str = "assistant", user: str = "user") -> DataFrame:
    """``(conv_id, formatted, segments)``: the text and its pieces, each marked as inside the loss mask or not."""
    def piece(text, in_loss=False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("in_loss"))

    def marks(role: Column, opening: bool) -> Column:
        if opening:
            other = F.concat(F.lit("[ROLE "), F.regexp_replace(F.hex(F.encode(role, "UTF-8")), "$", "] "))
            return F.when(role == user, "[INST] ").when(role == assistant, "<s> ").otherwise(other)
        return F.when(role == user, " [/INST]").when(role == assistant, " </s>").otherwise(" [/ROLE]")

    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        after = F.get(F.col("turns"), i + 1)["role"]
        text = escape(turn["text"])
        return F.array(
            piece(F.when(before.eqNullSafe(turn["role"]), "[NEXT]").otherwise(marks(turn["role"], True))),
            F.struct(text.alias("text"), (turn["role"] == assistant).alias("in_loss")),
            piece(F.when(after.eqNullSafe(turn["role"]), "").otherwise(marks(turn["role"], False))))

    made = sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return made.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The original turns, array of (role, text), read back from a formatted text."""
    blocks = F.regexp_extract_all(formatted, F.lit(
        r"(?s)((?:\[INST\] |<s> |\[ROLE [0-9A-F]*\] ).*?(?: \[/INST\]| </s>| \[/ROLE\]))"), F.lit(1))

    def of_block(block: Column) -> Column:
        code = F.regexp_extract(block, r"^\[ROLE ([0-9A-F]*)\] ", 1)
        role = (F.when(block.startswith("[INST] "), "user").when(block.startswith("<s> "), "assistant")
                .otherwise(F.decode(F.unhex(code), "UTF-8")))
        body = F.regexp_replace(block, r"^(?:\[INST\] |<s> |\[ROLE [0-9A-F]*\] )|(?: \[/INST\]| </s>| \[/ROLE\])\z", "")
        return F.transform(F.split(body, r"\[NEXT\]", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its loss text, both read back from the formatted output."""
    out = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (out.withColumn("loss", loss)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
