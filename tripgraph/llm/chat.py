"""Chat formatting: conversations as training text with a loss mask, reversibly.

A formatted conversation is a run of blocks ``### role:\\ntext</turn>\\n``.
Adjacent turns of one role share a block, their texts parted by ``<next>``.
Control strings inside a text get a backslash in their middle and backslashes
are doubled, so a text can never end its own block and reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, HEAD_END, CLOSE, NEXT = "### ", ":\n", "</turn>\n", "<next>"


def escape(text: Column) -> Column:
    """Break every control string inside ``text`` with a backslash."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    marked = F.regexp_replace(doubled, "#(?=##)", r"#\\")
    return F.regexp_replace(marked, "<(?=/turn>|next>)", r"<\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\([\\#/n])", "$1")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` (the text) and ``segments``: the pieces
    that make up ``formatted``, in order, each with ``loss`` true where a model
    is trained on it (the texts of ``loss_role``, without any mark). Turns are
    ordered by ``turn``, ties by role and text; repeated rows are repeated
    turns; NULL roles and texts count as empty, and a NULL ``conv_id`` is a
    conversation of its own. Other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def pieces(turn: Column, at: Column) -> Column:
        before = F.get("turns", at - 1)
        start = F.concat(F.lit(OPEN), F.replace(escape(turn["role"]), F.lit(":"), F.lit(":\\")), F.lit(HEAD_END))
        mark = (
            F.when(at == 0, start)
            .when(before["role"] == turn["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(CLOSE), start))
        )
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == loss_role).alias("loss")),
        )

    body = F.flatten(F.transform("turns", pieces))
    last = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    segments = ordered.select("conv_id", F.concat(body, last).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a formatted conversation."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.instr(block, HEAD_END)
        role = unescape(F.replace(F.substr(block, F.lit(len(OPEN) + 1), head - len(OPEN) - 1), F.lit(":\\"), F.lit(":")))
        texts = F.split(F.substr(block, head + len(HEAD_END)), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn counts, lengths and SHA-256 digests per conversation."""
    loss = F.array_join(
        F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescape(part["text"])), ""
    )
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").alias("size")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
