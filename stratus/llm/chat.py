"""Conversations as training text that reads back exactly.

Each turn becomes ``<|im_start|>role``, a new line, its text and ``<|im_end|>``. After rendering, a parser
for this grammar reads the turn back; where the result differs from the source, because the text holds a
control string or something that looks escaped, the turn is rendered again with such content escaped: a
backslash goes after the ``<`` of each control string, one more where there are some already. Reading
takes one backslash away again, so every text and role survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import let

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts the model learns to write.
LEARNED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|im_(?:start|end)\|>)", "<$1")


def escape_role(role: Column) -> Column:
    """A role on one line and without ``<``: backslashes are doubled, then new lines and ``<`` spelled out."""
    for raw, spelled in (("\\", "\\\\"), ("\n", "\\n"), ("<", "\\l")):
        role = F.replace(role, F.lit(raw), F.lit(spelled))
    return role


def unescape_role(role: Column) -> Column:
    plain = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\l"), F.lit("<"))
    return F.array_join(F.transform(F.split(role, r"\\\\"), plain), "\\")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, END, 1)
        role = F.substring_index(head, "\n", 1)
        text = F.substring(head, F.char_length(role) + 2, F.char_length(head))
        return F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def segments(role: Column, text: Column) -> Column:
    """A turn as three pieces of formatted text, each with whether the model learns to write it."""

    def pieces(role: Column, text: Column) -> Column:
        piece = lambda value, learned: F.struct(value.alias("text"), learned.alias("learned"))
        learned = role == LEARNED_ROLE
        return F.array(piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), piece(text, learned), piece(F.lit(END + "\n"), F.lit(False)))

    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    survives = parse(rendered(role, text)) == source
    return F.when(survives, pieces(role, text)).otherwise(pieces(escape_role(role), escape_text(text)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` (pieces of it with the loss mask) of each conversation.

    Turns come by ``turn``, null last; rows that repeat one come by role and text. A null role or text
    counts as empty, and rows without a conv_id form one conversation.
    """
    part = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", part("role"), part("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda t: segments(t["role"], t["text"])))
    return gathered.select("conv_id", pieces.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda s: s["learned"]), lambda s: unescape_text(s["text"])), "")


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations read back as: number and digest of turns, length and digest of learned text."""
    listed = lambda turns: F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read_back = let(parse(F.col("formatted")), lambda t: F.struct(F.size(t).cast("long").alias("n_turns"), F.sha2(listed(t), 256).alias("turns_sha256")))
    learned = let(learned_text(F.col("segments")), lambda t: F.struct(F.char_length(t).cast("long").alias("loss_chars"), F.sha2(t, 256).alias("loss_sha256")))
    return formatted.select("conv_id", read_back.alias("turns"), learned.alias("loss"), F.char_length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "turns.*", "loss.*", "formatted_chars"
    )
