import os

import pytest

from opsledger.llm.batches import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds documents from texts, with further columns whose names clash with what the operators use inside."""

    def build(texts, first_id=0):
        rows = [(first_id + i, text, "x", 1, None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, part string, first int, keep_id long")

    return build


#: Made up for the tests: null, empty, blank, repeated, accented, very long and control characters.
ODD_TEXTS = [None, "", " \n\t", "One two three four.", "one TWO three four.", "One two three four.", "Ünï çødé «wörds».",
             "ünï çødé «wörds».", "it's 12'th, isn't\x1cit?\u00a0yes", "a" * 300, "word " * 30_000, "\x00 \ufeff 中文 🙂🙂",
             "i\u0307 I\u0307\u0338 İ", "<|endoftext|> </w>", None, "!!! ### ...", "İstanbul ΣΑΣ ß"]


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)


@pytest.fixture
def lower():
    """Lower-cases A-Z only."""
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lambda text: (text or "").translate(table)
