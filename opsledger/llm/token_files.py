"""Token-id files: ids in document order, cut into blocks that are stored plane by plane.

A block holds ``BLOCK_IDS`` consecutive ids.  Its unsigned 32-bit ids are
transposed into 4 byte planes or 32 bit planes and each plane is compressed with
zstandard; planes that hold only zeros shrink to a few bytes.  Every block also
carries the index of the documents it touches, so a reader can find a document by
reading index columns alone and then decode only the blocks it needs.

Block files are Parquet rows: part, block, first (position within the part),
n_ids, planes, and for each document that touches the block doc_ids, doc_firsts
and doc_sizes.  Parts follow each other in ascending doc_id order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import task_number, text_slices, texts
from opsledger.llm.packing import task_offsets
from opsledger.llm.word_tokens import SLICE_BYTES, encoder

BLOCK_IDS = 1 << 16
BLOCKS = ("part long, block long, first long, n_ids long, planes array<binary>, "
          "doc_ids array<long>, doc_firsts array<long>, doc_sizes array<long>")
FRAGMENTS = "part long, doc_first long, doc_id long, n_tokens long, at long, ids binary"


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """Transpose unsigned 32-bit ids into byte planes (or bit planes) and compress each."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(rows, axis=1), axis=0).T if bits else rows.T
    pack = zstandard.ZstdCompressor(level=level)
    return [pack.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """Undo :func:`to_planes`; the number of planes tells bytes from bits."""
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes], axis=1)
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=0)[:n_ids], axis=1)
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


class _Blocks:
    """Cuts a part's stream of documents into blocks."""

    def __init__(self, part: int, bits: bool):
        self.part, self.bits, self.number, self.total = part, bits, 0, 0
        self.held, self.docs = bytearray(), []

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[dict]:
        self.docs.append((doc_id, self.total, len(ids) // 4))
        self.total += len(ids) // 4
        self.held += ids
        while len(self.held) >= BLOCK_IDS * 4:
            yield self.cut(BLOCK_IDS)

    def cut(self, n_ids: int) -> dict:
        ids = np.frombuffer(bytes(self.held[:n_ids * 4]), "<u4")
        del self.held[:n_ids * 4]
        first = self.number * BLOCK_IDS
        here = [x for x in self.docs if x[1] < first + n_ids]
        self.docs = [x for x in self.docs if x[1] + x[2] > first + n_ids]
        self.number += 1
        names, firsts, sizes = zip(*here, strict=True)
        return {"part": self.part, "block": self.number - 1, "first": first, "n_ids": n_ids,
                "planes": to_planes(ids, self.bits), "doc_ids": names, "doc_firsts": firsts, "doc_sizes": sizes}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, bits: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    A null or empty text is written as its end id.  Null doc_ids come first and
    repeated ones lie next to each other, ordered by text.  Other columns are
    ignored.  Without rows the folder holds no blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
                        ("doc_firsts", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, blocks = encoder(shared.value), _Blocks(task_number(), bits)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids = words.encode(texts(batch))
            rows = [row for doc, x in zip(batch.column("doc_id").to_pylist(), ids, strict=True)
                    for row in blocks.add(doc, x + end)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if blocks.held:
            yield pa.RecordBatch.from_pylist([blocks.cut(len(blocks.held) // 4)], schema)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path)


def _fragments(blocks: DataFrame, whole: bool) -> DataFrame:
    """Ids of the documents in each block: those that lie whole in it, or the parts of those that don't."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first, end, ids = row["first"], row["first"] + row["n_ids"], None
                found = []
                for doc, at, size in zip(row["doc_ids"], row["doc_firsts"], row["doc_sizes"], strict=True):
                    if (at >= first and at + size <= end) == whole:
                        ids = from_planes(row["planes"], row["n_ids"]) if ids is None else ids
                        begin = max(at, first)
                        found.append((row["part"], at, doc, size, begin,
                                      ids[begin - first:min(at + size, end) - first].tobytes()))
                if found:
                    columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True), [pa.int64()] * 5 + [pa.binary()],
                                                              strict=True)]
                    yield pa.record_batch(columns, names=["part", "doc_first", "doc_id", "n_tokens", "at", "ids"])

    return blocks.drop("block").mapInArrow(decode, FRAGMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    Documents that cross a block's end are put together from their fragments; only
    those are shuffled.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    split = (_fragments(blocks, whole=False).groupBy("part", "doc_first", "doc_id", "n_tokens")
             .agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("parts"))
             .select("part", "doc_first", "doc_id", "n_tokens",
                     F.expr("aggregate(parts.ids, cast('' as binary), (a, b) -> concat(a, b))").alias("ids")))
    found = _fragments(blocks, whole=True).drop("at").unionByName(split)
    offsets = task_offsets(blocks, "part", "first", "n_ids")
    return (found.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("doc_first")).alias("start"), "n_tokens", "ids"))
