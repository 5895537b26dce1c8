"""Conversations as training text that reads back as what was said.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. The parser knows no
other strings that begin with ``<|``; one backslash after the ``<`` is taken
off, so ``<\\|`` reads as ``<|``. A turn is first written as it is, parsed and
compared with its source. Only where the two differ, because the text holds a
control string or an escaped one, a backslash is added to each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """The text with one more backslash in each ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _parts(written: Column) -> Column:
    """The text cut at each ``<|``; every part but the first begins with a control string's name."""
    return F.split(written, r"<\|")


def _content(part: Column, control: str) -> Column:
    return unescaped(F.substring(part, len(control) - 1, F.length(part)))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    parts = _parts(formatted)
    roles = F.filter(parts, lambda p: p.startswith(TURN[2:]))
    texts = F.filter(parts, lambda p: p.startswith(TEXT[2:]))
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(_content(role, TURN).alias("role"), _content(text, TEXT).alias("text")),
    )


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, formatted, segments and same.

    ``segments`` are the pieces of ``formatted`` in order, each with its text
    and whether it is learned (the loss mask): only what ``learned_role``
    says is. ``same`` tells whether the parsed text equals the source.

    Turns are ordered by number, a null one first; turns that share a number
    by role, then text, and rows that repeat are turns of their own. Null
    roles and texts are empty, and a null id is a conversation of its own.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))

    def write(role: Column, text: Column) -> Column:
        return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))

    plain = write(F.col("role"), F.col("text"))
    read = F.get(parse(plain), F.lit(0))
    faithful = (F.size(_parts(plain)) == 4) & (read["role"] == F.col("role")) & (read["text"] == F.col("text"))
    rows = rows.withColumn("faithful", faithful)
    for name in ("role", "text"):
        rows = rows.withColumn(f"written_{name}", F.when(F.col("faithful"), F.col(name)).otherwise(escaped(F.col(name))))
    said = F.struct("turn", "role", "text", "written_role", "written_text")
    talks = rows.groupBy("id").agg(F.array_sort(F.collect_list(said)).alias("said"))

    def segments(turn: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN), turn["written_role"], F.lit(TEXT)).alias("text"), F.lit(False).alias("learned")),
            F.struct(turn["written_text"].alias("text"), (turn["role"] == learned_role).alias("learned")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")),
        )

    talks = talks.withColumn("segments", F.flatten(F.transform("said", segments)))
    talks = talks.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    source = F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    same = parse(F.col("formatted")) == source
    return talks.select(F.col("id").alias(id_col), "formatted", "segments", same.alias("same"))


def read_back(talks: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations say, as counts and digests: ``id_col``,
    n_turns, turns_sha256 (role and text of each turn, each followed by a line
    end), loss_chars and loss_sha256 (all learned text), formatted_chars."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescaped(s["text"]))
    read = talks.select(
        id_col, F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), F.array_join(learned, "").alias("learned")
    )
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
