"""Encode texts with a word-level BPE vocabulary, each distinct word once.

The vocabulary drops white space, never merges across it and keeps letters and digits
apart from punctuation.  So a text's ids are the ids of its words in a row, and a
word's ids are those of the word without its closing punctuation and of that.  A task
keeps the ids it has met and calls the tokenizer for new words only.
"""

from __future__ import annotations

import os
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 600_000
#: Larger slices of text repeat more of their words.
SLICE_BYTES = 8 << 20
#: ASCII punctuation but for the apostrophe, which may begin an ending such as 's.
CLOSING = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.ignores_case = self.tokenizer.normalizer.normalize_str("A") == "a"
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        """Encode words that are not known yet."""
        ordered = list(words - self.known.keys())
        for at in range(0, len(ordered), 10_000):
            part = ordered[at:at + 10_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            for word, item in zip(part, encoded, strict=True):
                ids = item.ids
                self.known[word] = pack(f"<{len(ids)}I", *ids)

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words."""
        known = self.known
        ids = [known.get(word) for word in words]
        new = [at for at, found in enumerate(ids) if found is None]
        parts = []
        for at in new:
            word = words[at]
            bare = word.rstrip(CLOSING)
            parts.append((bare, word[len(bare):]) if bare[-1:].isalnum() else (word, b""))  # of ASCII bytes
        self._learn(set().union(*parts))
        for at, (bare, closing) in zip(new, parts, strict=True):
            ids[at] = known[bare] + known[closing]
        while len(known) > self.cached_words:  # frequent words turn up first and stay
            known.popitem()
        return ids

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text; there must be no nulls."""
        # I with a dot above becomes another letter than i with one, so A-Z wait for the tokenizer then.
        if self.ignores_case and not pc.any(pc.match_substring(texts, "\u0307")).as_py():
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)  # a subset of the white space that the vocabulary drops
        words = split.flatten().dictionary_encode()
        ids = self._ids(words.dictionary.cast(pa.binary()).to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        index = np.int32 if ends[-1] < 1 << 31 else np.int64
        place = np.repeat(((np.cumsum(sizes) - sizes)[word] - ends[:-1]).astype(index), sizes[word])
        place += np.arange(ends[-1], dtype=index)
        tokens = np.frombuffer(b"".join(ids), "<u4")[place].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
        return [tokens[a:b] for a, b in pairwise(cuts)]


def encoder(vocabulary: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of this Python worker; it outlives a task when Spark reuses the worker."""
    key = hash((vocabulary, cached_words))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary, cached_words)
    return _encoders[key]
