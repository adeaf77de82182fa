"""Format conversations as training text, with typed content parts and a loss mask.

A turn becomes ``<turn>role<text>content</turn>``.  Inside roles and texts a
backslash is written ``\\b`` and ``<`` is written ``\\l``, so no text can imitate a
marker and every text can be restored.  Content is a list of parts: text parts are
flattened in order, and an image, audio or document part leaves a placeholder such as
``<image>`` whose reference and token count are listed in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that an attachment takes where its part states none.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART = "struct<type:string,text:string,ref:string,tokens:bigint>"


def escaped(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    return F.replace(text, F.lit("<"), F.lit("\\l"))


def restored(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """Content that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens")).cast(PART))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENT_TOKENS), F.lit(False))


def format_chat(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text per conversation.

    ``turns`` has conv_id, turn, role and parts (an array of ``type, text, ref,
    tokens``).  Turns are ordered by turn, nulls first, and ties by role and content,
    so repeated rows stay as repeated turns.  A null role, text or list of parts
    counts as empty, and a part of an unknown type as text.  Rows without a conv_id
    form one conversation.  A conversation is one training example and has to fit in a row.

    Returns conv_id, formatted, loss_spans (start from 0 and length, in characters, of
    each text of ``trained_roles``), attachments (type, ref, tokens) in the order of
    their placeholders, and attachment_tokens.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    content = F.array_join(F.transform(parts, lambda p: F.when(
        _is_attachment(p), F.concat(F.lit("<"), p["type"], F.lit(">"))).otherwise(escaped(p["text"]))), "")
    default = F.create_map(*[F.lit(x) for item in ATTACHMENT_TOKENS.items() for x in item])
    attached = F.transform(F.filter(parts, _is_attachment), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"),
        F.coalesce(p["tokens"], default[p["type"]]).cast("long").alias("tokens")))
    rows = turns.select("conv_id", "turn", "role", content.alias("content"), attached.alias("attached"))
    rows = rows.withColumn("head", F.concat(F.lit("<turn>"), escaped(F.col("role")), F.lit("<text>")))
    rows = rows.withColumn("segment", F.concat("head", "content", F.lit("</turn>")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.coalesce(F.sum(F.length("segment")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.when(F.col("role").isin(*trained_roles),
                  F.struct((before + F.length("head")).alias("start"), F.length("content").alias("length")))
    rows = rows.select("conv_id", F.row_number().over(order).alias("place"), "segment", span.alias("span"), "attached")
    joined = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "segment", "span", "attached"))).alias("t"))
    result = joined.select("conv_id", F.array_join("t.segment", "").alias("formatted"),
                           F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"),
                           F.flatten("t.attached").alias("attachments"))
    return result.withColumn("attachment_tokens", F.aggregate(
        "attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    pieces = F.split(formatted, "<turn>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda t: F.struct(
        restored(F.substring_index(t, "<text>", 1)).alias("role"),
        restored(F.substring_index(F.substring_index(t, "<text>", -1), "</turn>", 1)).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, restored and in order."""
    return F.array_join(F.transform(spans, lambda s: restored(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def summarize(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns, text under the loss mask, and their digests."""
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def conversation_summary(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text) and describe the result."""
    return summarize(format_chat(turns.withColumn("parts", text_part(F.col("text")))))
