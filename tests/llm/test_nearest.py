"""Nearest neighbours through the graph, against all cosines."""

import numpy as np
import pytest

from ledgerlens.llm.nearest import embedding_neighbours, nearest_neighbours
from ledgerlens.llm.small_world import build, nearest
from tests.conftest import SF

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def test_graph_finds_most_neighbours():
    drawn = np.random.default_rng(12)
    vectors = drawn.standard_normal((20, 24))[drawn.integers(0, 20, 5000)] + 0.7 * drawn.standard_normal((5000, 24))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    asked = vectors[::25]
    found = nearest(vectors, build(vectors), asked)[:, :5]
    best = np.argsort(-asked @ vectors.T, axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(found, best)]) > 0.95


@pytest.mark.parametrize("shard_rows", [8192, 30])
def test_neighbours_equal_brute_force(spark, shard_rows):
    drawn = np.random.default_rng(3)
    vectors = {k: drawn.standard_normal(6).tolist() for k in range(150)}
    vectors |= {k: vectors[1] for k in range(200, 260)} | {300: [2 * x for x in vectors[2]], 301: [-0.0] * 5 + [1e200], 302: [0.0] * 5 + [1.0]}
    odd = [(400, None), (401, []), (402, [0.0] * 6), (403, [1.0, None] * 3), (404, [float("nan")] * 6), (405, [float("inf")] * 6)]
    odd += [(406, [1.0, 2.0]), (None, vectors[5]), (7, vectors[7])]
    rows = [(k, v, "x", 1) for k, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, SCHEMA)
    asked = table.where("vec_id % 10 = 0 or vec_id > 300")
    got: dict = {}
    for r in nearest_neighbours(table, asked, shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    unit = {k: np.array(v) / np.abs(v).max() for k, v in vectors.items()}
    unit = {k: v / np.linalg.norm(v) for k, v in unit.items()}
    assert set(got) == {k for k in vectors if k % 10 == 0 or k > 300}
    for query, found in got.items():
        best = sorted((-round(float(unit[query] @ v), 12), k) for k, v in unit.items() if k != query)[:5]
        assert [(n, k) for n, k, _ in found] == [(n, k) for n, (_, k) in enumerate(best, 1)]
        assert np.allclose([s for _, _, s in found], [-s for s, _ in best], atol=1e-12)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [2.0, 1.0], "x", 1)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(one, one).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
    assert nearest_neighbours(one.limit(0), one).count() == nearest_neighbours(one, one.limit(0)).count() == 0


def test_recall_on_embeddings(spark):
    rows = spark.read.parquet(f"{SF}/embeddings.parquet").toPandas()
    vectors = np.stack(rows.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = embedding_neighbours(spark, SF).toPandas().groupby("query_id").vec_id.agg(set)
    hits = []
    for at in np.flatnonzero(rows.vec_id % 50 == 0):
        cosine = vectors @ vectors[at]
        cosine[at] = -2
        hits.append(len(got[rows.vec_id[at]] & set(rows.vec_id[np.argsort(-cosine)[:5]])) / 5)
    assert np.mean(hits) > 0.95
