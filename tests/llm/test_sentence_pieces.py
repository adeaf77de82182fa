import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from opsledger.llm import sentence_pieces
from opsledger.llm.queries import piece_model, piece_tokens


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=piece_model())


def test_equals_library(spark, documents, odd_texts, library):
    draw = random.Random(3)
    parts = [*" \n\t\x00▁abcdeé̇Σß中🙂<s>/_unk", "</s>", "<0x0A>", "  ", "ing", "the", " the"]
    texts = odd_texts + ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(500)]
    texts += ["".join(draw.choices("abcdefgh", k=100_000)), " " * 50_000]
    docs = documents(texts)
    found = {r.doc_id: r for r in sentence_pieces.encode_and_decode(docs.unionByName(docs.limit(3)), piece_model()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_eos=True)
        assert found[i].ids == expected
        assert found[i].decoded == library.decode(expected)
    assert sentence_pieces.encode_and_decode(docs.limit(0), piece_model()).count() == 0


def test_words_leave_and_return(monkeypatch, library):
    monkeypatch.setattr(sentence_pieces, "CACHED_WORDS", 2)
    pieces = sentence_pieces.PieceEncoder(piece_model())
    for text in ["one two three four", "four three, two", "one"]:
        assert pieces.encode([text])[0].tolist() == library.encode(text, add_eos=True)


def test_digests(spark, tmp_path, documents, library):
    documents(["Some words, twice.", None]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in piece_tokens(spark, str(tmp_path)).collect()}
    for i, text in enumerate(["Some words, twice.", ""]):
        ids = library.encode(text, add_eos=True)
        assert found[i] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            sha256(library.decode(ids).encode()).hexdigest())
