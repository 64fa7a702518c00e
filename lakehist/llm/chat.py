"""Conversations as training text that reads back to the same turns.

A turn is written as ``<|im_start|>role``, a line break, its text,
``<|im_end|>`` and a line break.  The text of every turn is parsed again at
once.  A turn that doesn't come back as it was holds control strings; it is
escaped and then does.  The escape puts a backslash after the ``<`` of every
``<|``, ``<\\|``, ``<\\\\|`` and so on, so taking one away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_LINE = "<|line|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(f"{START}"), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def _parse_turn(turn: Column) -> Column:
    """Role and text of one rendered turn without its end mark; null if it breaks the grammar."""
    body = F.substring(turn, len(START) + 1, 2**31 - 1)
    role = F.substring_index(body, "\n", 1)
    text = F.substring(body, F.char_length(role) + 2, F.lit(2**31 - 1))
    plain_role = F.replace(role, F.lit(_LINE), F.lit(""))
    valid = F.startswith(turn, F.lit(START)) & F.contains(body, F.lit("\n")) & ~F.contains(plain_role, F.lit("<|")) & ~F.contains(text, F.lit("<|"))
    return F.when(valid, F.struct(_unescape(F.replace(role, F.lit(_LINE), F.lit("\n"))).alias("role"), _unescape(text).alias("text")))


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), _parse_turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss_spans``, ``n_turns`` and ``recovered``.

    ``loss_spans`` (begin, length in characters of ``formatted``) cover the
    texts of the role ``learn``.  ``recovered`` is the parsed output; the job
    fails if it differs from the source.  Turns follow ``order``, ties the role
    and text; null roles and texts are empty; repeated rows are turns of their
    own; rows with a null id form one conversation.  Other columns are ignored.
    """
    rows = turns.select(F.col(conversation), F.col(order).alias("__order"), F.coalesce(role, F.lit("")).alias("__role"), F.coalesce(text, F.lit("")).alias("__text"))
    source = F.struct(F.col("__role").alias("role"), F.col("__text").alias("text"))
    plain = F.split(_render(F.col("__role"), F.col("__text")), r"<\|im_end\|>\n")
    same = (F.size(plain) == 2) & _parse_turn(plain[0]).eqNullSafe(source)
    rows = rows.withColumn("__same", same)
    escaped_role = F.replace(_escape(F.col("__role")), F.lit("\n"), F.lit(_LINE))
    rows = rows.withColumns({"__written_role": F.when(F.col("__same"), F.col("__role")).otherwise(escaped_role),
                             "__written": F.when(F.col("__same"), F.col("__text")).otherwise(_escape(F.col("__text")))})
    size = F.char_length("__written_role") + F.char_length("__written")
    along = Window.partitionBy(conversation).orderBy("__order", "__role", "__text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__end", F.sum((size + len(START + END) + 2).cast("long")).over(along))
    begin = F.col("__end") - len(END) - 1 - F.char_length("__written")
    turn = F.struct("__end", F.col("__role").alias("role"), F.col("__text").alias("text"), _render(F.col("__written_role"), F.col("__written")).alias("written"),
                    begin.alias("begin"), F.char_length("__written").cast("long").alias("length"))
    found = rows.groupBy(conversation).agg(F.array_sort(F.collect_list(turn)).alias("__turns"))
    found = found.withColumn("formatted", F.array_join(F.transform("__turns", lambda t: t["written"]), ""))
    found = found.withColumn("recovered", parse_conversation(F.col("formatted")))
    original = F.transform("__turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(F.col("recovered").eqNullSafe(original), F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back to its turns")))
    spans = F.transform(F.filter("__turns", lambda t: t["role"] == learn), lambda t: F.struct(t["begin"].alias("begin"), t["length"].alias("length")))
    return found.select(conversation, checked.alias("formatted"), spans.alias("loss_spans"), F.size("recovered").cast("long").alias("n_turns"), "recovered")


def text_under_loss(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """The unescaped text that the loss spans cover, joined."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(F.col(formatted), (s["begin"] + 1).cast("int"), s["length"].cast("int")))), "")
