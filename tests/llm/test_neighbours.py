"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import neighbours as nb


def brute_force(rows, k, queries):
    """(query id, rank, id, score) of rows (id, vector), by plain sorting."""
    ok = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and None not in v
          and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))]
    out = []
    for a, (i, q) in enumerate(ok):
        if queries(i):
            found = sorted((-float((v * q).sum()), j) for b, (j, v) in enumerate(ok) if b != a and len(v) == len(q))
            out += [(i, r, j, -s) for r, (s, j) in enumerate(found[:k], 1)]
    return sorted(out)


def test_neighbours_equal_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_POINTS", 150), ("BLOCK_QUERIES", 20), ("LEAF_POINTS", 16)):
        monkeypatch.setattr(nb, name, size)
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(6).round(2).tolist()) for i in range(400)]
    rows += [(i, [1.0] + [0.0] * 5) for i in range(400, 600)]  # one vector many times
    rows += [(600, None), (601, [0.0] * 6), (602, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (603, [float("nan")] * 6),
             (604, [float("inf")] * 6), (None, [1.0] * 6), (605, [1.0, 2.0]), (610, [3.0, 1.0]), (400, [2.0] * 6), (606, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = sorted(map(tuple, nb.nearest_neighbours(df.repartition(4), F.col("vec_id") % 10 == 0, k=7).collect()))
    want = brute_force(rows, 7, lambda i: i % 10 == 0)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    np.testing.assert_allclose([g[3] for g in got], [w[3] for w in want], rtol=0, atol=1e-12)
    assert nb.nearest_neighbours(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("relax, least", [(1.0, 1.0), (1.3, 0.9)])
def test_recall_of_relaxed_search(relax, least):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    points = centres[rng.integers(0, 30, 6000)] + 0.3 * rng.standard_normal((6000, 16))
    tree = nb.VantageTree(points, np.arange(6000), np.arange(6000), 10)
    queries = points[::100]
    places, _ = tree.search(queries, 10, relax)
    found = tree.vectors[places[:, :10]]
    scores = np.einsum("qkd,qd->qk", found, queries)
    tenth = np.sort(queries @ points.T, axis=1)[:, -10]
    assert (scores >= tenth[:, None] - 1e-9).mean() >= least


def test_job_returns_twenty_each(spark, sf001):
    got = nb.embedding_neighbours(spark, sf001).groupBy("query_id").count().collect()
    assert got and {r["count"] for r in got} == {20}
