from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from opsledger.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=200))
def test_golomb_round_trip(values):
    ordered = np.array(sorted(values), np.uint64)
    assert (golomb_decode(*golomb_encode(ordered), len(ordered)) == ordered).all()


def test_groups_equal_brute_force(spark, documents, odd_texts, lower):
    texts = odd_texts + [f"text {i % 40}" for i in range(300)] + ["HOT copy", "hot COPY"] * 100
    found = {r.doc_id: r for r in exact_duplicates(documents(texts).repartition(5)).collect()}
    assert len(found) == len(texts)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(i)
    for text, members in groups.items():
        for i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (members[-1], len(members), i == members[-1])
            assert found[i].text_sha256 == sha256(text.encode()).hexdigest()


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (2, "c"), (2, "c")], "doc_id long, text string")
    found = sorted((r.text_sha256[:4], r.doc_id or -1, r.keep_id, r.group_size, r.kept)
                   for r in exact_duplicates(docs).collect())
    name = {x: sha256(x.encode()).hexdigest()[:4] for x in "abc"}
    assert found == sorted([(name["a"], -1, 1, 2, False), (name["b"], -1, None, 1, True), (name["a"], 1, 1, 2, True),
                            (name["c"], 2, 2, 2, True), (name["c"], 2, 2, 2, True)])


def test_no_documents(spark, documents):
    assert exact_duplicates(documents(["x"]).limit(0)).count() == 0
