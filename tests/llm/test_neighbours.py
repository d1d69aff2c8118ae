"""Neighbours that the forest finds against all distances, on made-up vectors."""

import numpy as np
import pytest

from paysight.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_distances(vectors, queries, k):
    """Nearest ids of each query among all vectors that can be compared."""
    sound = {
        i: np.array(v, np.float32).astype(float) for i, v in vectors
        if v is not None and None not in v and np.isfinite(v).all() and np.any(np.array(v) != 0)
    }
    found = {}
    for q in queries:
        if q in sound:
            far = sorted((float(np.sqrt(((v - sound[q]) ** 2).sum())), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
            found[q] = far[:k]
    return found


def run(spark, vectors, step, k, **options):
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], SCHEMA)
    found = {}
    for row in neighbours.nearest(table, table.where(f"vec_id % {step} = 0"), k, **options).orderBy("query", "rank").collect():
        found.setdefault(row.query, []).append((row.distance, row.id))
        assert row.rank == len(found[row.query])
    return found


def recall(found, true):
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in true.items())
    return hits / sum(map(len, true.values()))


@pytest.mark.parametrize("grouped", [True, False])
def test_recall_with_many_regions(spark, grouped):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(6000, 16))
    if grouped:
        x = draw.normal(size=(60, 16)).repeat(100, 0) * 5 + x * 0.3
    vectors = list(enumerate(x.astype(np.float32).tolist()))
    found = run(spark, vectors, 50, 10, region_rows=500)
    true = all_distances(vectors, range(0, 6000, 50), 10)
    assert found.keys() == true.keys() and {len(n) for n in found.values()} == {10}
    assert recall(found, true) >= 0.93


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [-0.0, 1.0], [0.0, 1.0], [1.0], [2.0], [1.0, 2.0, 3.0]]
    copies = [[3.0, 4.0]] * 40  # more copies than neighbours asked for
    vectors = list(enumerate([*odd, *copies, [3.0, 4.5], [1e30, 1.0]]))
    found = run(spark, vectors, 1, 5)
    true = {q: near for q, near in all_distances(vectors, range(len(vectors)), 5).items() if near}
    assert {q: [i for _, i in n] for q, n in found.items()} == {q: [i for _, i in n] for q, n in true.items()}
    assert all(np.allclose([d for d, _ in found[q]], [d for d, _ in true[q]], rtol=1e-12) for q in true)


def test_empty_table(spark):
    assert run(spark, [], 1, 5) == {}
    assert run(spark, [(0, [1.0, 2.0])], 1, 5) == {}
