import numpy as np
import pytest

from opsledger.llm import vector_dedup


def build(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")


@pytest.mark.parametrize("block", [40, 8192])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_dedup, "TILE_VECTORS", 16)
    draw = np.random.default_rng(7)
    centers = draw.normal(size=(6, 24))
    rows = np.concatenate([draw.normal(size=(80, 24)), *(c + draw.normal(size=(25, 24)) * s for c, s in
                                                         zip(centers, (0, .05, .2, .3, .35, .4), strict=True))])
    rows = (rows * draw.uniform(0.01, 100, (len(rows), 1))).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    names = np.arange(len(rows))
    while (better := np.minimum(names, np.where(linked, names, len(rows)).min(axis=1))).tolist() != names.tolist():
        names = better
    odd = {1000: None, 1001: [0.0] * 24, 1002: [float("nan")] * 24, 1003: [None] * 24, 1004: [1.0], 1005: [float("inf")] * 24}
    given = [(i, x.tolist(), "x") for i, x in enumerate(rows)] + [(k, v, None) for k, v in odd.items()]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             vector_dedup.near_duplicates(spark, build(spark, given + given[:5])).collect()}
    expected = {i: (int(linked[i].sum()), int(names[i]), names[i] == i) for i in range(len(rows))}
    assert found == expected | {k: (0, k, True) for k in odd}


def test_each_number_of_dimensions_is_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [3.0, 0.1]), (6, [1.0]), (7, [-1.0])]
    found = vector_dedup.near_duplicates(spark, build(spark, [(*r, "x") for r in rows])).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}


def test_no_usable_vectors(spark):
    assert vector_dedup.near_duplicates(spark, build(spark, [])).count() == 0
    assert vector_dedup.near_duplicates(spark, build(spark, [(1, None, "x")])).collect() == [(1, 0, 1, True)]
