import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsledger.llm.packing import pack, sequences
from opsledger.llm.queries import word_vocabulary
from opsledger.llm.token_files import BLOCK_IDS, from_planes, read_token_files, to_planes, write_token_files
from opsledger.llm.word_tokens import WordEncoder


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return word_vocabulary(tokenizers)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer_on_random_text(vocabulary, encode):
    draw = random.Random(5)
    bits = ["a", "B", "é", "\u0301", "'s", "'", "'T", ".", ",", "»", "!?", " ", "\n", "\x1c", "\u0085", "0", "中", "İ",
            "I\u0307", "Σ", "\u0338", "=", "_", "🙂", "\x00"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 14))) for _ in range(3000)]
    found = WordEncoder(vocabulary, cached_words=100).encode(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode(x) for x in texts]


def test_packing_holds_every_token_once(spark, documents, odd_texts, vocabulary, encode):
    docs = documents(odd_texts).repartition(3)
    pieces = pack(docs, vocabulary, end_id=2, sequence_length=512).cache()
    expected = {i: [*encode(text), 2] for i, text in enumerate(odd_texts)}
    found = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids)
        assert r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id] += ids
    assert found == expected
    whole = sequences(pieces).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in whole] == list(range(len(whole)))
    assert {r.n_tokens for r in whole[:-1]} == {512} and all(len(r.ids) == 4 * r.n_tokens for r in whole)
    gaps = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert gaps.where("n != end").count() == 0


def test_packing_nothing(spark, documents, vocabulary):
    assert pack(documents(["x"]).limit(0), vocabulary, end_id=2).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.array([0, 1, 2**32 - 1, 49_407, 7, 7, 7, 65_536, 3], "<u4")
    planes = to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4) and (from_planes(planes, len(ids)) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, documents, odd_texts, vocabulary, encode, tmp_path, bits):
    texts = [*odd_texts, "long " * (2 * BLOCK_IDS + 5), "end"]
    write_token_files(documents(texts).repartition(4), str(tmp_path / "files"), vocabulary, end_id=1, bits=bits)
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = [*encode(text), 1]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(texts)


def test_token_files_of_nothing(spark, documents, vocabulary, tmp_path):
    write_token_files(documents(["x"]).limit(0), str(tmp_path / "files"), vocabulary, end_id=1)
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
