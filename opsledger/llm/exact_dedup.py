"""Exact deduplication by exchanging compressed fingerprints instead of texts.

1. Each task hashes its texts, sorts the distinct fingerprints and sends every
   owner of a fingerprint range its part as a Golomb-coded list.
2. An owner answers each list with a bitmap that marks the fingerprints it has
   seen from more than one sender.
3. Only texts marked that way, or repeated within their own list, are shuffled;
   grouping them by their whole text verifies them byte by byte.

A fingerprint that a third of all rows share is one entry in each sender's list,
and grouping by text counts copies before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.batches import task_number, text_bytes, text_slices
from opsledger.session import stored

DOCS_PER_LIST = 1 << 18
DOCS_PER_OWNER = 1 << 15
FILTER_BITS = 1 << 24
SENT = ("sender long, owner long, n long, quotients binary, remainders binary, width int, "
        "doc_ids array<long>, digests array<binary>, slots array<int>, repeated array<boolean>")


def golomb_encode(values: np.ndarray) -> tuple[bytes, bytes, int]:
    """Golomb-Rice code of ascending unsigned 64-bit values: unary quotients and fixed-width remainders of the gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(ends[-1] + 1, np.uint8)
    unary[ends] = 1
    low = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width:]
    return np.packbits(unary).tobytes(), np.packbits(low).tobytes(), width


def golomb_decode(quotients: bytes, remainders: bytes, width: int, n: int) -> np.ndarray:
    """The values that :func:`golomb_encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    high = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    bits = np.zeros((n, 64), np.uint8)
    bits[:, 64 - width:] = np.unpackbits(np.frombuffer(remainders, np.uint8))[:n * width].reshape(n, width)
    low = np.packbits(bits, axis=1).view(">u8").reshape(-1).astype(np.uint64)
    return np.cumsum((high << np.uint64(width)) + low, dtype=np.uint64)


def _lists(sender: int, owners: int, doc_ids: list, digests: list[bytes]) -> Iterator[dict]:
    """One sender's documents as a list for each owner."""
    prints = np.frombuffer(b"".join(x[:8] for x in digests), ">u8").astype(np.uint64)
    span = (1 << 64) // owners + 1
    order = np.argsort(prints, kind="stable")
    cuts = np.searchsorted(prints[order], np.array([k * span for k in range(1, owners)], np.uint64))
    for owner, rows in enumerate(np.split(order, cuts)):
        if len(rows):
            values, slots, counts = np.unique(prints[rows], return_inverse=True, return_counts=True)
            quotients, remainders, width = golomb_encode(values - np.uint64(owner * span))
            yield {"sender": sender, "owner": owner, "n": len(values), "quotients": quotients,
                   "remainders": remainders, "width": width, "doc_ids": [doc_ids[i] for i in rows],
                   "digests": [digests[i] for i in rows], "slots": slots, "repeated": counts[slots] > 1}


def _send(docs: DataFrame, owners: int) -> DataFrame:
    schema = pa.schema([("sender", pa.int64()), ("owner", pa.int64()), ("n", pa.int64()), ("quotients", pa.binary()),
                        ("remainders", pa.binary()), ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("digests", pa.list_(pa.binary())), ("slots", pa.list_(pa.int32())),
                        ("repeated", pa.list_(pa.bool_()))])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, digests, sent = [], [], task_number() << 24
        for batch in text_slices(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            digests += [sha256(text.lower()).digest() for text in text_bytes(batch)]  # bytes: A-Z only
            if len(digests) >= DOCS_PER_LIST:
                yield pa.RecordBatch.from_pylist(list(_lists(sent, owners, doc_ids, digests)), schema)
                doc_ids, digests, sent = [], [], sent + 1
        if digests:
            yield pa.RecordBatch.from_pylist(list(_lists(sent, owners, doc_ids, digests)), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, SENT)


def _answer(lists: pa.Table) -> pa.Table:
    """An owner's bitmaps, one for each list that it received."""
    rows = lists.to_pylist()
    seen = [golomb_decode(x["quotients"], x["remainders"], x["width"], x["n"]) for x in rows]
    values, counts = np.unique(np.concatenate(seen), return_counts=True)
    shared = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in seen]
    return pa.table({"sender": lists["sender"], "owner": lists["owner"], "bitmap": pa.array(bitmaps, pa.binary())})


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its digest and whether its text needs a closer look."""
    for batch in batches:
        for row in batch.to_pylist():
            shared = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8)).astype(bool)[row["slots"]]
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["digests"], pa.binary()),
                                   pa.array(shared | np.array(row["repeated"], bool))],
                                  names=["doc_id", "digest", "suspect"])


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield pa.record_batch([batch.column("doc_id"), pc.ascii_lower(pc.fill_null(batch.column("text"), ""))],
                              names=["doc_id", "text"])


def _with_bit(df: DataFrame) -> tuple[DataFrame, Column]:
    """Adds the word of a bit filter that a doc_id falls into, and gives its bit in that word."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    return (df.withColumn("filter_word", F.shiftright(place, 6)),
            F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64(doc_id), {FILTER_BITS}L), 64) as int))"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once A-Z are lower-cased; the largest doc_id of a group stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null texts
    count as empty, so they form one group with empty ones.  A null ``doc_id`` is
    smaller than any other.  Rows that repeat both id and text are copies like any
    others, and all of them carry ``kept`` if theirs is the largest id.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    owners = -(-docs.count() // DOCS_PER_OWNER) or 1
    lists = stored(_send(docs, owners), "fingerprints")
    answers = (lists.select("sender", "owner", "n", "quotients", "remainders", "width").groupBy("owner")
               .applyInArrow(_answer, "sender long, owner long, bitmap binary"))
    marked = stored(lists.select("sender", "owner", "doc_ids", "digests", "slots", "repeated")
                   .join(answers, ["sender", "owner"])
                   .mapInArrow(_mark, "doc_id long, digest binary, suspect boolean"), "suspects")

    # A bit filter of fixed size keeps most other texts out of the shuffle. A false hit only adds a text to it.
    suspects, bit = _with_bit(marked.where("suspect"))
    mask = suspects.groupBy("filter_word").agg(F.bit_or(bit).alias("filter_mask"))
    texts, bit = _with_bit(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = (texts.join(F.broadcast(mask), "filter_word").where(F.col("filter_mask").bitwiseAND(bit) != 0)
             .select("doc_id", "text").mapInArrow(_lower, "doc_id long, text string"))
    groups = (texts.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
              .select(F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "keep_id", "copies"))
    alone = F.col("copies").isNull()
    return (marked.join(groups, "digest", "left")
            .withColumn("keep_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
