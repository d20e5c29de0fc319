"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from roundlens.llm import near_vectors
from tests.llm.test_near_documents import smallest_reachable


def test_lattice_points_are_the_nearest():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(200, 8)) * 3
    point = near_vectors.nearest_points(x)
    assert np.all(point.sum(axis=1) % 2 == 0) and np.all(2 * point % 2 == (2 * point % 2)[:, :1])
    steps = near_vectors.shortest_vectors()
    assert len(steps) == 240 and np.all((steps ** 2).sum(axis=1) == 2)
    away = ((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2)
    assert np.all(((x - point) ** 2).sum(axis=1)[:, None] <= away + 1e-9)


@pytest.mark.parametrize("size", [64, 20, 5])
def test_links(spark, size):
    draw = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x)
    rows = []
    for centre in range(60):
        base = unit(draw.normal(size=size))
        for _ in range(draw.integers(1, 25)):
            rows.append((unit(base + unit(draw.normal(size=size)) * draw.uniform(0, 0.2)) * draw.uniform(0.1, 9),
                         int(draw.integers(0, 2))))
    rows += [rows[0]] * 5
    order = draw.permutation(len(rows))
    table = [(int(i), [float(np.float32(x)) for x in v], label, 0.5) for i, (v, label) in zip(order, rows)]
    vectors = np.array([r[1] for r in table])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (vectors @ vectors.T >= 0.98) & (np.array([r[2] for r in table])[:, None] == [r[2] for r in table])
    np.fill_diagonal(near, False)
    links = [(table[a][0], table[b][0]) for a, b in zip(*np.nonzero(near))]
    group = smallest_reachable([r[0] for r in table], links)
    n = len(table)
    odd = [(n, None, 1, 0.0), (n + 1, [0.0] * size, 1, 0.0), (n + 2, [float("nan")] * size, 1, 0.0), (n + 3, table[0][1], None, 0.0),
           (n + 4, [None] + table[0][1][1:], 0, 0.0), (n + 5, [float("inf")] * size, 1, 0.0), (n + 6, [], 1, 0.0), (n + 7, [1.0], 1, 0.0)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int, cell double")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(frame).collect()}
    expected = {r[0]: (int(k), group[r[0]], group[r[0]] == r[0]) for r, k in zip(table, near.sum(axis=1))}
    assert got == expected | {r[0]: (0, r[0], True) for r in odd}


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 3), (1, [1.0, 2.0], 3), (None, [1.0, 2.0], 3)],
                                  "vec_id long, embedding array<float>, label int")
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in near_vectors.near_vectors(frame).collect()) == [
        (0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0
