"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints within 3 bits of each other differ by at most one bit in
one of their 32-bit halves.  So each distinct fingerprint is filed under both
halves, looks up its halves and their one-bit neighbours there, and every match
is verified on the complete distance.  Neighbours are enumerated upwards only (0
to 1), which finds each pair from one side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import text_bytes, text_slices
from opsledger.llm.components import connected_components
from opsledger.session import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as an unsigned 64-bit integer; 0 without words."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.array(hashes[at:at + HASHES_AT_ONCE], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(x, shingle_words) for x in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits (3 at most), each pair once."""
    if max_bits > 3:
        raise ValueError("one-bit neighbours of two halves find pairs within 3 bits only")
    halves = F.array(F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("value")),
                     F.struct(F.lit(1).alias("half"), F.col("fingerprint").bitwiseAND(0xFFFFFFFF).alias("value")))
    filed = prints.select("fingerprint", F.explode(halves).alias("h")).select("fingerprint", "h.half", "h.value")
    raised = F.expr("transform(filter(sequence(0, 31), i -> shiftright(value, i) & 1 = 0),"
                    " i -> value | shiftleft(1L, i))")
    looked_up = filed.select(F.col("fingerprint").alias("other"), "half", "value").unionByName(
        filed.select(F.col("fingerprint").alias("other"), "half", F.explode(raised).alias("value")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (filed.join(looked_up, ["half", "value"])
            .where((F.col("fingerprint") != F.col("other")) & (distance <= max_bits))
            .select(F.greatest("fingerprint", "other").alias("a"), F.least("fingerprint", "other").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    without words (null, empty, white space) have fingerprint 0 and are linked like
    any others.  Documents with one fingerprint enter the search once.  A null
    ``doc_id`` takes no part in naming a component, unless it has no other member.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id
    (the smallest doc_id of the component).
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(spark, near_pairs(distinct, max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.select("fingerprint", "component").join(smallest, "component").drop("component")
    return (prints.join(ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
