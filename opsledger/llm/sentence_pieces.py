"""SentencePiece encoding and decoding for vocabularies of merges.

A text is cut into symbols of one character each.  An agenda holds every pair of
neighbours that the vocabulary knows as a piece, best score first and leftmost among
equals.  The first pair is merged and the new symbol's pairs join the agenda, until it
is empty.  What is left and unknown is spelled in bytes.

White space only begins pieces, never ends or divides them, so no merge crosses from a
word into the white space after it.  So each distinct word is encoded once, and its ids
are compared with the sentencepiece library's there and then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.batches import text_slices, texts

SPACE = "▁"
CACHED_WORDS = 600_000
CODED = "doc_id long, ids array<int>, decoded string"


class PieceEncoder:
    """Encoder and decoder over one model file's pieces and scores."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        named = {library.id_to_piece(i): i for i in every}
        plain = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.order = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or any(map(library.is_unused, every)):
            raise ValueError("the model has pieces that span several words or are unused")
        if library.normalize("a") != f"{SPACE}a":
            raise ValueError("the model does not begin texts with white space")
        self.of_byte = [named.get(f"<0x{i:02X}>", library.unk_id()) for i in range(256)]
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, by its agenda of neighbouring pairs."""
        order, symbols = self.order.get, list(word)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        pairs = [order(word[i:i + 2]) for i in range(len(word) - 1)]
        agenda = [(first, left) for left, first in enumerate(pairs) if first is not None]
        heapify(agenda)
        while agenda:
            first, left = heappop(agenda)
            right = after[left]
            # An entry is out of date once one of its symbols was merged.
            if not symbols[left] or right == len(symbols) or order(symbols[left] + symbols[right]) != first:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = upto = after[right]
            if upto < len(symbols):
                before[upto] = left
                if (found := order(symbols[left] + symbols[upto])) is not None:
                    heappush(agenda, (found, left))
            if (earlier := before[left]) >= 0 and (found := order(symbols[earlier] + symbols[left])) is not None:
                heappush(agenda, (found, earlier))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            ids += [self.ids[symbol]] if symbol in self.ids else [self.of_byte[i] for i in symbol.encode()]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, and compare them with the library's ids."""
        expected = self.library.encode([word.removeprefix(SPACE) for word in words], num_threads=1)
        for word, library_ids in zip(words, expected, strict=True):
            ids = self.merge(word)
            if ids != library_ids and word != SPACE:  # a text cannot consist of the leading space alone
                raise ValueError(f"ids of {word[:100]!r} differ from the sentencepiece library's")
            self.known[word] = np.array(ids, np.int32).tobytes()

    def encode(self, given: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the model's end id last."""
        known, end = self.known, np.array([self.library.eos_id()], np.int32).tobytes()
        split = [self.words(text) for text in self.library.normalize(given)] if given else []
        self._learn([word for word in set(chain.from_iterable(split)) if word not in known])
        found = [np.frombuffer(b"".join([known[word] for word in words]) + end, np.int32) for words in split]
        while len(known) > CACHED_WORDS:  # frequent words turn up first and stay
            known.popitem()
        return found

    def decode(self, encoded: list[np.ndarray]) -> list[str]:
        return self.library.decode([ids.tolist() for ids in encoded], num_threads=1) if encoded else []


_encoders: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker; it outlives a task when Spark reuses the worker."""
    key = hash(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of each text, the end id included, and the text that they decode to: doc_id, ids, decoded.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows with a
    null or repeated ``doc_id`` are encoded like any other.  A null text counts as
    empty, which has the end id alone.  No rows in, no rows out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(shared.value)
        for batch in text_slices(batches):
            ids = pieces.encode(texts(batch).to_pylist())
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                                   pa.array(pieces.decode(ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CODED)
