from hashlib import sha256

import numpy as np
import pytest

from opsledger.llm import centroids


def brute_force(rows, k, rounds, seed):
    """K-means by comparing every vector with every centroid."""
    order = sorted(rows, key=lambda r: (sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r))
    middle = [list(v) for _, v in order[:k]]

    def assign():
        for _, v in rows:
            yield min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(middle))

    for _ in range(rounds):
        members = [[v for (_, v), (_, i) in zip(rows, assign(), strict=True) if i == j] for j in range(len(middle))]
        middle = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, middle, strict=True)]
    found = list(assign())
    own = {j: sum(d for d, i in found if i == j) for _, j in found}
    return sorted((n, i, d, own[i], sum(own.values()), middle[i]) for (n, _), (d, i) in zip(rows, found, strict=True))


@pytest.mark.parametrize("k", [1, 8, 40])
def test_equals_brute_force(spark, k):
    draw = np.random.default_rng(5)
    # A coarse grid gives many equal distances and equal vectors.
    rows = [(i, [int(x) for x in draw.integers(-3, 4, 5)]) for i in range(300)] + [(7, [3] * 5), (-1, [900_000_000] * 2 + [0] * 3)]
    given = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, cluster string").repartition(7)
    found = centroids.cluster(spark, given, k, 4, 3).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, k, 4, 3)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    found = centroids.cluster(spark, spark.createDataFrame([(None, [4, 4]), (2, [1, 1])], schema)).collect()
    assert sorted((r.cluster, r.vec_id, r.distance) for r in found) == [(0, 2, 0), (1, None, 0)]
    assert centroids.cluster(spark, spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="do not fit"):
        centroids.cluster(spark, spark.createDataFrame([(1, [1 << 40])], schema))


def test_whole_numbers(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 0.0]),
            (7, [0.0, 0.0])]
    found = centroids.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), dims=2).collect()
    assert [(r.vec_id, r.vector) for r in found] == [(1, [512, -1]), (7, [0, 0])]
