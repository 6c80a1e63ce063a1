r"""Chat formatting whose text reads back as the turns it was made from.

Grammar: a conversation is a row of turns; a turn is ``<turn ROLE>``, a line
break, its text and ``</turn>``. The role is URL-encoded. The parser ends a
turn at the first ``</turn>`` and takes one backslash out of ``</\turn>``,
``</\\turn>`` and so on. Each text is rendered as it is and parsed; where the
result differs from the source, the text is escaped, which adds that backslash.
The whole conversation is then parsed once more and must equal its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"</(\\*)turn>", r"</\\$1turn>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"</\\(\\*)turn>", "</$1turn>")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ">\n", 1)
        return F.struct(F.url_decode(F.substr(head, F.lit(7))).alias("role"), unescape(F.substr(part, F.char_length(head) + 3)).alias("text"))

    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conv_id: conv_id, formatted and loss_spans.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by
    turn, then role and text; null roles and texts are empty, and repeated rows
    are repeated turns. A null conv_id is a conversation of its own. Other
    columns are ignored. ``loss_spans`` holds the place (from 1) and length, in
    UTF-8 bytes of ``formatted``, of each text spoken by ``learned_role``.

    Turns are shuffled once by conv_id; a conversation has to fit in a row.
    The job fails if a conversation doesn't read back as its source.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = parse(render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    turns = turns.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    turns = turns.withColumn("rendered", render(F.col("role"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("stop", F.sum(F.octet_length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    size = F.octet_length("body")
    span = F.when(F.col("role") == learned_role, F.struct((F.col("stop") - len(END) - size + 1).cast("int").alias("start"), size.alias("length")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "rendered", span.alias("span"), "role", "text"))).alias("t"))
    chats = grouped.select(
        "conv_id",
        F.array_join(F.col("t.rendered"), "").alias("formatted"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    failed = F.raise_error(F.concat(F.lit("conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), F.lit(" doesn't read back as its source")))
    return chats.select("conv_id", F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(failed.cast("string")).alias("formatted"), "loss_spans")


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted.cast("binary"), s["start"], s["length"]).cast("string"))), "")
