"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task.

A text is split into pieces.  Each piece that a task has not met before becomes rows
of tokens by position, first one per byte.  A recursive query joins neighbours with
the merge table and contracts each piece's leftmost pair of lowest rank, until no pair
is left that the vocabulary knows.  Decoding joins ids with the vocabulary and
aggregates their bytes in order.

Long pieces stay cheap in two ways.  They are cut where no token of the vocabulary could
lie across, as nothing is ever contracted there.  And in what is still long, all places of
the lowest pair are contracted in one step.  That equals one place at a time if the bytes
of every token contract to that token, as in any trained vocabulary: contracting a pair
then never makes a pair of lower rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.batches import text_bytes, text_slices

#: Contractions, letters, digits and other characters, each with one space before, and runs of white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 400_000
QUERY_ROWS = 4_000_000
#: Bytes from which a piece is cut, and contracted in all places at once: for shorter ones that costs more than it saves.
LONG_PIECE = 64

FINISHED = """
SELECT piece, pos, upto, token, last = $steps AS unfinished
FROM state JOIN (SELECT piece AS ended, max(step) AS last FROM state GROUP BY piece) ON piece = ended AND step = last
ORDER BY piece, pos
"""
#: A token covers the positions from pos to before upto.  ``pick`` orders a piece's pairs by rank, then place.
CONTRACT_FIRST = """
WITH RECURSIVE state(piece, pos, upto, token, step) AS (
  SELECT piece, pos, upto, token, 0 FROM unmerged
  UNION ALL
  SELECT s.piece, s.pos, if(s.pos = m.pos, m.upto, s.upto), if(s.pos = m.pos, m.token, s.token), s.step + 1
  FROM state s JOIN (
    SELECT piece, min(token) AS token, arg_min(pos, pick) AS pos, arg_min(gone, pick) AS gone,
           arg_min(upto, pick) AS upto
    FROM (SELECT a.piece, a.pos, b.pos AS gone, b.upto, merges.token,
                 merges.token::BIGINT * 4294967296 + a.pos AS pick
          FROM state a JOIN state b ON a.piece = b.piece AND a.upto = b.pos
          JOIN merges ON merges.head = a.token AND merges.tail = b.token)
    GROUP BY piece) m ON s.piece = m.piece
  WHERE s.pos <> m.gone AND s.step < $steps
)""" + FINISHED
#: All places of the lowest pair at once.  Of pairs that overlap, as in "aaa", every other one is contracted.
CONTRACT_ALL = """
WITH RECURSIVE state(piece, pos, upto, token, step) AS (
  SELECT piece, pos, upto, token, 0 FROM unmerged
  UNION ALL (
  WITH pairs AS (
    SELECT a.piece, a.pos, b.pos AS gone, b.upto, merges.token
    FROM state a JOIN state b ON a.piece = b.piece AND a.upto = b.pos
    JOIN merges ON merges.head = a.token AND merges.tail = b.token
    WHERE a.step < $steps),
  lowest AS (
    SELECT pairs.*, row_number() OVER places AS n, lag(gone) OVER places IS DISTINCT FROM pos AS apart
    FROM pairs JOIN (SELECT piece, min(token) AS token FROM pairs GROUP BY piece) USING (piece, token)
    WINDOW places AS (PARTITION BY piece ORDER BY pos)),
  contracted AS (
    SELECT * FROM lowest
    QUALIFY (n - max(if(apart, n, 0)) OVER (PARTITION BY piece ORDER BY pos)) % 2 = 0)
  SELECT s.piece, s.pos, coalesce(c.upto, s.upto), coalesce(c.token, s.token), s.step + 1
  FROM state s LEFT JOIN contracted c ON s.piece = c.piece AND s.pos = c.pos
  SEMI JOIN contracted changed ON s.piece = changed.piece
  ANTI JOIN contracted other ON s.piece = other.piece AND s.pos = other.gone)
)""" + FINISHED
DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


class ByteBPE:
    """Encoder and decoder over a vocabulary of ranked byte strings."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.split = regex.compile(pattern).findall
        self.begun = {token[:i] for token in self.ranks for i in range(1, len(token) + 1)}
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = np.array([(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                          for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks],
                         np.int32).reshape(-1, 3)
        self._table("merges", head=pairs[:, 0], tail=pairs[:, 1], token=pairs[:, 2])
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32),
                    bytes=[token.decode("latin-1") for token in self.ranks])  # one character for each byte

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _stretches(self, piece: bytes) -> list[bytes]:
        """The piece, cut wherever no token lies across."""
        begun, ranks = self.begun, self.ranks
        cut, start, reach = [], 0, 1
        for i in range(len(piece)):
            if i == reach:
                cut.append(piece[start:i])
                start, reach = i, i + 1
            end = i + 2
            while end <= len(piece) and (token := piece[i:end]) in begun:
                if end > reach and token in ranks:
                    reach = end
                end += 1
        cut.append(piece[start:])
        return cut

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that are no tokens themselves."""
        cut = [self._stretches(piece) if len(piece) >= LONG_PIECE else [piece] for piece in pieces]
        distinct = set().union(*cut)
        long = [stretch for stretch in distinct if len(stretch) >= LONG_PIECE]
        short = list(distinct.difference(long))
        ids = dict(zip(short + long, self._contract(short, CONTRACT_FIRST) + self._contract(long, CONTRACT_ALL), strict=True))
        return [b"".join([ids[stretch] for stretch in stretches]) for stretches in cut]

    def _contract(self, pieces: list[bytes], query: str) -> list[bytes]:
        """Ids of each piece by a recursive query."""
        sizes = np.array([len(x) for x in pieces], np.int64)
        pos = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        rows = {"piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), "pos": pos, "upto": pos + 1,
                "token": self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]}
        ids = [b""] * len(pieces)
        while len(rows["piece"]):
            self._table("unmerged", **rows)
            # A query keeps the rows of all its steps, so a long piece is taken further by the next query.
            steps = max(1, QUERY_ROWS // len(rows["piece"]))
            self.db.execute(query, {"steps": steps})
            found = {name: np.asarray(column) for name, column in self.db.fetchnumpy().items()}
            more = found.pop("unfinished").astype(bool)
            piece, token = found["piece"][~more], found["token"][~more].astype("<u4")
            cuts = np.flatnonzero(np.diff(piece)) + 1
            for at, part in zip(piece[np.concatenate([[0], cuts])] if len(piece) else [], np.split(token, cuts),
                                strict=False):
                ids[at] = part.tobytes()
            rows = {name: column[more].astype(np.int32) for name, column in found.items()}
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        new = set().union(*split) - self.known.keys()
        unmerged = []
        for piece in new:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                unmerged.append(piece)
            else:
                self.known[piece] = rank.to_bytes(4, "little")
        if unmerged:
            self.known.update(zip(unmerged, self._merge([x.encode() for x in unmerged]), strict=True))
        known = self.known
        ids = [b"".join([known[piece] for piece in pieces]) for pieces in split]
        while len(known) > CACHED_PIECES:  # frequent pieces turn up first and stay
            known.popitem()
        return ids

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each row of ids stands for."""
        sizes = np.array([len(x) // 4 for x in encoded], np.int64)
        self.db.register("ids", pa.table({
            "text": np.repeat(np.arange(len(encoded), dtype=np.int32), sizes), "pos": np.arange(sizes.sum()),
            "token": np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)}))
        self.db.execute(DECODE)
        found = self.db.fetchnumpy()
        self.db.unregister("ids")
        decoded = [b""] * len(encoded)
        for at, text in zip(found["text"], found["bytes"], strict=True):
            decoded[at] = text.encode("latin-1")
        return decoded


_coders: dict[int, ByteBPE] = {}


def coder(vocabulary: bytes) -> ByteBPE:
    """The coder of this Python worker; it outlives a task when Spark reuses the worker."""
    key = hash(vocabulary)
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBPE(vocabulary)
    return _coders[key]


def encode_and_decode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Ids of each text and what they decode to: doc_id, n_tokens, ids (little-endian unsigned 32-bit), decoded.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null text
    counts as empty, which has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(shared.value)
        for batch in text_slices(batches):
            ids = bpe.encode([text.decode() for text in text_bytes(batch)])
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary()), pa.array(bpe.decode(ids), pa.binary())],
                                  names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")
