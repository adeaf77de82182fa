"""Pack documents into training sequences by concatenating them and cutting at fixed positions.

Tasks encode their documents and number the tokens from 0; prefix sums over the
tasks' totals turn that into one position for the whole corpus.  Every
``sequence_length`` positions a sequence ends, so only the last one is short.  A
document that crosses a cut gives one record on each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.batches import task_number, text_slices, texts
from opsledger.llm.word_tokens import CACHED_WORDS, SLICE_BYTES, encoder
from opsledger.session import stored

ENCODED = "part long, first long, doc_id long, doc_tokens long, ids binary"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, memory: float = 1.0) -> DataFrame:
    """One row per document: its ids with ``end_id`` last, and its place among its task's tokens."""
    cached, slice_bytes = int(CACHED_WORDS * memory), int(SLICE_BYTES * memory)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = encoder(shared.value, cached), task_number(), 0
        for batch in text_slices(batches, max_bytes=slice_bytes):
            ids = [x + end for x in words.encode(texts(batch))]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            first = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.record_batch([pa.array(np.full(len(ids), part)), pa.array(first), batch.column("doc_id"),
                                   pa.array(sizes), pa.array(ids, pa.binary())],
                                  names=["part", "first", "doc_id", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def task_offsets(encoded: DataFrame, part: str, first: str, size: str) -> DataFrame:
    """Tokens before each task's first one: a prefix sum over one total per task.

    The result has one row per task, which bounds the window's single partition
    and makes it small enough to broadcast at any size of corpus.
    """
    totals = encoded.groupBy(part).agg(F.max(F.col(first) + F.col(size)).alias("total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))


def pack(docs: DataFrame, vocabulary: str, end_id: int, sequence_length: int = 4096, memory: float = 1.0) -> DataFrame:
    """Pieces of documents and where they lie in the training sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is packed as its end id alone.  Rows with a null or repeated
    ``doc_id`` are packed like any other.  No rows in, no pieces out.  A smaller ``memory``
    shrinks the workers' word caches and slices of text, for more CPU time.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    """
    encoded = stored(encode_documents(docs, vocabulary, end_id, memory=memory), "packing")
    offsets = task_offsets(encoded, "part", "first", "doc_tokens")
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("before") + F.col("first"))
    size = F.lit(sequence_length).cast("long")
    sequences = F.sequence(F.expr(f"at div {sequence_length}"),
                           F.expr(f"(at + doc_tokens - 1) div {sequence_length}"))
    cut = placed.withColumn("sequence_id", F.explode(sequences))
    begin = F.greatest("at", F.col("sequence_id") * size)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * size)
    return (cut.withColumn("start", begin - F.col("at")).withColumn("length", end - begin)
            .select("doc_id", "start", "length",
                    F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
                    "doc_tokens", "sequence_id",
                    (begin - F.col("sequence_id") * size).alias("offset")))


def sequences(pieces: DataFrame) -> DataFrame:
    """Join pieces into one row per sequence: sequence_id, n_tokens, ids.

    A sequence holds at most ``sequence_length`` pieces, so a group never grows
    with the corpus.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .withColumn("ids", F.expr("aggregate(parts.ids, cast('' as binary), (a, b) -> concat(a, b))"))
            .drop("parts"))
