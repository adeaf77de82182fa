"""Near-duplicate embeddings by exact cosine, comparing tiles of vectors in PCA order.

Vectors are scaled to length one and rotated so that their leading dimensions hold
most of their length.  A pair's product over the leading dimensions plus the product
of what is left of both lengths bounds its cosine; pairs whose bound stays below the
threshold are given up early and only the rest are multiplied out.

All vectors are dealt into blocks of fixed size and each pair of blocks is one piece of
work.  It returns a count for each vector and links that hold linked vectors together,
at most one for each vector, so a large group of copies never turns into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.components import connected_components
from opsledger.session import stored

BLOCK_VECTORS = 16_384
TILE_VECTORS = 1024
ROUNDING = 1e-5  # of the single-precision bounds


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _usable(vectors: DataFrame) -> DataFrame:
    """One vector for each vec_id, without null, infinite or only zero components."""
    once = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return once.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _scaled(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Axes of the unit vectors by falling variance around the origin; tasks send sums of products only."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            unit = _scaled(_matrix(batch.column("embedding"), dims))
            total += unit.T @ unit
        yield pa.record_batch([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["cell", "total"])

    cells = (vectors.select("embedding").mapInArrow(products, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect())
    return np.linalg.eigh(np.array([x.total for x in cells]).reshape(dims, dims))[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles of rotated unit vectors whose cosine reaches the threshold."""
    dims = a.shape[1]
    lead = min(dims, max(16, dims // 8))

    def leading(x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, 1 - (x[:, :lead] ** 2).sum(axis=1)))
        return np.column_stack([x[:, :lead], rest]).astype(np.float32)

    i, j = np.nonzero(leading(a) @ leading(b).T >= threshold - ROUNDING)
    if len(i) * 8 > len(a) * len(b):  # most of the tile is left: cheaper as a whole
        return np.nonzero(a @ b.T >= threshold)
    done = lead
    bound = np.einsum("ij,ij->i", a[i, :lead], b[j, :lead])
    while done < dims and len(i):
        upto = min(dims, 2 * done)
        bound += np.einsum("ij,ij->i", a[i, done:upto], b[j, done:upto])
        rest = np.sqrt((a[:, upto:] ** 2).sum(axis=1))[i] * np.sqrt((b[:, upto:] ** 2).sum(axis=1))[j]
        keep = bound + rest >= (threshold if upto == dims else threshold - ROUNDING)
        i, j, bound, done = i[keep], j[keep], bound[keep], upto
    return i, j


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest reachable node for every node, given those known so far and further links."""
    own = np.arange(len(labels))
    i, j = np.concatenate([i, own]), np.concatenate([j, labels])
    while True:
        before = labels.copy()
        least = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, i, least)
        np.minimum.at(labels, j, least)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _compare(threshold: float, dims: int):
    def compare(blocks: pa.Table) -> pa.Table:
        """Links within one block or between two."""
        order = np.argsort(blocks["block"].to_numpy())
        ids = [np.frombuffer(blocks["ids"][int(k)].as_py(), np.int64) for k in order]
        rows = [np.frombuffer(blocks["rows"][int(k)].as_py()).reshape(-1, dims) for k in order]
        same = len(rows) == 1
        a, b, base = rows[0], rows[-1], 0 if same else len(rows[0])
        links = np.zeros(base + len(b), np.int64)
        labels = np.arange(len(links))
        for x in range(0, len(a), TILE_VECTORS):
            for y in range(x if same else 0, len(b), TILE_VECTORS):
                i, j = linked_pairs(a[x:x + TILE_VECTORS], b[y:y + TILE_VECTORS], threshold)
                i, j = i + x, j + y + base
                if same:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    links += np.bincount(i, minlength=len(links)) + np.bincount(j, minlength=len(links))
                    labels = _joined(labels, i, j)
        found = np.flatnonzero(links)
        nodes = np.concatenate(ids)
        return pa.table({"vec_id": nodes[found], "other": nodes[labels[found]], "links": links[found]})

    return compare


def _links(vectors: DataFrame, dims: int, n: int, threshold: float) -> DataFrame:
    """Links among ``n`` vectors of one number of dimensions: vec_id, other (one it is linked with), links."""
    axes, n_blocks = principal_axes(vectors, dims), math.ceil(n / BLOCK_VECTORS)

    def pack(group: pa.Table) -> pa.Table:
        rows = _scaled(_matrix(pc.cast(group["embedding"].combine_chunks(), pa.list_(pa.float64())), dims)) @ axes
        return pa.table({"block": group["block"][:1], "ids": [group["vec_id"].to_numpy().tobytes()],
                         "rows": [np.ascontiguousarray(rows).tobytes()]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
    blocks = vectors.select(block, "vec_id", "embedding").groupBy("block").applyInArrow(
        pack, "block long, ids binary, rows binary")
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner")
    pairs = blocks.select("*", partner).select("block", "ids", "rows", F.least("block", "partner").alias("low"),
                                               F.greatest("block", "partner").alias("high"))
    return pairs.groupBy("low", "high").applyInArrow(_compare(threshold, dims), "vec_id long, other long, links long")


def near_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and keep one of each linked group.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    that are null, zero, or hold a null or non-finite component link with nothing, and
    others only with vectors of as many dimensions.  Rows that repeat a vec_id count as one
    vector, the largest of them; rows without one as well.

    Returns one row per vec_id: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id that links reach) and kept (it is that one).
    """
    everyone = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    usable = stored(_usable(vectors), "vectors")
    sizes = usable.groupBy(F.size("embedding").alias("dims")).count().collect()
    if not sizes:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.lit(True).alias("kept"))
    found = [stored(_links(usable.where(F.size("embedding") == size.dims), size.dims, size["count"], threshold), "vector-links")
             for size in sizes]
    found = reduce(DataFrame.unionByName, found)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (everyone.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
