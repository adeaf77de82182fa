import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from opsledger.llm import byte_bpe


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def encode(vocabulary):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def test_ids_and_texts_come_back(spark, documents, odd_texts, vocabulary, encode):
    found = {r.doc_id: r for r in byte_bpe.encode_and_decode(documents(odd_texts), vocabulary).collect()}
    for i, text in enumerate(odd_texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encode(text or "")
        assert found[i].n_tokens == len(encode(text or "")) and bytes(found[i].decoded) == (text or "").encode()


def test_long_pieces_take_several_queries(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(byte_bpe, "QUERY_ROWS", 2000)
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 3)
    coder = byte_bpe.ByteBPE(vocabulary)
    texts = ["onceuponatime" * 50, "short", "", "zzzz" * 99 + " then more words follow here"]
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == [encode(x) for x in texts]


def test_long_texts_without_a_break(vocabulary, encode):
    """Random letters, words run together, four letters only, and runs in which pairs overlap."""
    some = random.Random(7)
    texts = ["".join(some.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "".join(some.choices("ACGT", k=50_000)),
             "".join(some.choices(["once", "upon", "a", "time", "there", "was", "the", "sea"], k=20_000)),
             "".join(some.choices("的一是不了在", k=10_000)), *["a" * n for n in range(60, 75)], "=-" * 500 + "-" * 501]
    coder = byte_bpe.ByteBPE(vocabulary)
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == [encode(x) for x in texts]


def test_tokens_contract_to_themselves(vocabulary):
    """What contracting all places at once relies on."""
    coder = byte_bpe.ByteBPE(vocabulary)
    ids = [rank.to_bytes(4, "little") for rank in coder.ranks.values()]
    for query in (byte_bpe.CONTRACT_FIRST, byte_bpe.CONTRACT_ALL):
        assert coder._contract(list(coder.ranks), query) == ids


def test_empty_table_and_repeated_rows(spark, documents, vocabulary):
    docs = documents(["the same text"])
    assert byte_bpe.encode_and_decode(docs.limit(0), vocabulary).count() == 0
    assert byte_bpe.encode_and_decode(docs.union(docs), vocabulary).distinct().count() == 1
