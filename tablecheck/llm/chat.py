"""Chat examples for supervised fine-tuning, one for every assistant turn.

An example holds all turns up to and including one assistant turn.  Only that reply is
trainable; the earlier ones are context.  Each turn is written as

    <turn>role
    text</turn>

Control strings inside roles and texts are escaped, so no text can open or close a
turn, and :func:`read_turns` gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    r"""Double each backslash, then write the ``<`` of control strings as ``\l``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit(OPEN), F.lit("\\lturn>")), F.lit(CLOSE), F.lit("\\l/turn>"))


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`: between doubled backslashes, single ones start an escape."""
    parts = F.split(text, r"\\\\", -1)
    plain = lambda part: F.replace(F.replace(part, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n"))
    return F.array_join(F.transform(parts, plain), "\\")


def write_turn(turn: Column) -> Column:
    """A turn as text.  Line breaks in a role are escaped, as the first one ends it."""
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(OPEN), role, F.lit("\n"), escape(turn["text"]), F.lit(CLOSE))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    bodies = F.filter(F.split(formatted, OPEN, -1), lambda part: part != "")

    def turn(body: Column) -> Column:
        inner = F.substring(body, F.lit(1), F.char_length(body) - len(CLOSE))
        head = F.instr(inner, "\n")
        return F.struct(unescape(F.substring(inner, F.lit(1), head - 1)).alias("role"),
                        unescape(F.substring(inner, head + 1, F.char_length(inner))).alias("text"))

    return F.transform(bodies, turn)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per example: ``id_col``, ``example``, ``formatted``, ``loss_start``, ``loss_length``.

    ``formatted[loss_start : loss_start + loss_length]`` (in characters, from 0) is the reply
    to train on, still escaped.  Turns after the last reply, or all turns of a conversation
    without one, form a last example that trains on nothing (``loss_length`` 0).

    Null roles and texts are empty; rows with equal turn numbers go by role, then text, and
    repeated rows stay; null ids form one conversation; other columns are left out.  A
    conversation must fit in a task's memory, as its last example holds all of it.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    one = F.struct(F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    written = chats.select("id", F.size("turns").alias("size"), F.transform("turns", write_turn).alias("written"),
                           F.transform("turns", lambda t: t["role"] == trained_role).alias("trained"))
    ends = F.filter(F.sequence(F.lit(1), F.col("size")), lambda k: F.element_at("trained", k) | (k == F.col("size")))
    examples = written.select("id", "written", "trained", F.posexplode(ends).alias("example", "end"))
    formatted = F.array_join(F.slice("written", F.lit(1), F.col("end")), "")
    last, trains = F.element_at("written", F.col("end")), F.element_at("trained", F.col("end"))
    head = F.instr(last, "\n")
    return examples.select(
        F.col("id").alias(id_col), "example", formatted.alias("formatted"), F.char_length(last).alias("last"),
        head.alias("head"), trains.alias("trains"),
    ).select(
        id_col, "example", "formatted",
        F.when(F.col("trains"), F.char_length("formatted") - F.col("last") + F.col("head"))
        .otherwise(F.char_length("formatted")).alias("loss_start"),
        F.when(F.col("trains"), F.col("last") - F.col("head") - len(CLOSE)).otherwise(0).alias("loss_length"))


def digest_chats(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests per conversation, read back from formatted examples alone."""
    reply = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.groupBy(id_col).agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))),
                                 lambda x: x["reply"]), "").alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    turns = rows.select("*", read_turns(F.col("whole")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
