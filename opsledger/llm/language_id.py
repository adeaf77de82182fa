"""Identify languages by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters.  A
document's own list is compared with each profile by the out-of-place distance:
how far each n-gram has moved, or the whole profile's length if it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.batches import text_bytes, text_slices

PROFILE_GRAMS = 400
HELD_GRAMS = 1 << 20
UNDETERMINED = "und"
BLANK = 32
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text's letters, words held apart by one blank, as ascending codes with their counts.

    A code holds 21 bits for each letter.  Texts without letters have no n-grams.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.int64)
    letter = _is_letter()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of several other characters in a row the first stays, as a blank
    c = np.concatenate([[BLANK], np.where(letter, points, BLANK)[keep], np.full(int(letter[-1]), BLANK)])
    pairs = (c[:-1] << 21) | c[1:]
    grams = np.concatenate([c[c != BLANK], pairs, (pairs[:-1] << 21) | c[2:]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(first, append=len(grams))


def learn_profiles(labelled: DataFrame, profile_grams: int = PROFILE_GRAMS) -> DataFrame:
    """The most frequent n-grams of each language: lang, gram, rank (from 0).

    ``labelled`` needs ``text`` and ``lang``; every row with both counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                grams, where = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
                total = np.bincount(where, np.concatenate([x[1] for x in found])).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total)],
                                      names=["lang", "gram", "n"])

        for batch in text_slices(batches):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch), strict=True):
                by_lang.setdefault(lang, []).append(text.decode())
            for lang, texts in by_lang.items():
                held.setdefault(lang, []).append(count_grams("\n".join(texts)))
            if sum(len(x[0]) for found in held.values() for x in found) > HELD_GRAMS:
                yield from merged()
                held.clear()
        yield from merged()

    counts = labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= profile_grams)
            .select("lang", "gram", (F.col("place") - 1).alias("rank")))


class _Profiles:
    """All profiles as one table of ranks: a row for each language, a column for each n-gram."""

    def __init__(self, rows: list, profile_grams: int):
        self.size = profile_grams
        self.langs = sorted({row.lang for row in rows})
        self.grams = np.array(sorted({row.gram for row in rows}), np.int64)
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        number = {lang: i for i, lang in enumerate(self.langs)}
        self.ranks[[number[row.lang] for row in rows],
                   np.searchsorted(self.grams, [row.gram for row in rows])] = [row.rank for row in rows]

    def nearest(self, text: str) -> tuple[str, float]:
        grams, counts = count_grams(text)
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != top] = len(self.grams)
        ranks = self.ranks[:, at]
        moved = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(moved.argmin())
        return self.langs[best], 1 - float(moved[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: DataFrame, profile_grams: int = PROFILE_GRAMS) -> DataFrame:
    """Name the language of each text.

    ``docs`` has a column ``document``, which holds whatever the caller wants back
    beside the answer, and ``text``, unless that is a field of ``document``: then it
    travels to the tasks' Python once.  Returns document, lang_pred and score: 1
    for a list in the profile's own order, 0 for one that shares nothing with it.
    Null texts, texts without a letter, and all texts when there are no profiles,
    are ``und`` with score 0.  Equal distances go to the first language by name.
    """
    known = docs.sparkSession.sparkContext.broadcast(_Profiles(profiles.collect(), profile_grams))

    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch.column("document")
            text = batch.column("text") if "text" in batch.schema.names else document.field("text")
            yield pa.record_batch([document, text], names=["document", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(with_text(batches)):
            found = [known.value.nearest(text.decode()) for text in text_bytes(batch)]
            yield pa.record_batch([batch.column("document"), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())],
                                  names=["document", "lang_pred", "score"])

    schema = docs.select("document", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*[c for c in docs.columns if c in ("document", "text")]).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, from which no profile learns."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
