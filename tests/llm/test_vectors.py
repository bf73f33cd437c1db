"""Top-k search against comparing everything with everything, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlake.llm import vectors


def plain_top(rows: list[tuple[int, list[float]]], k: int) -> list[tuple[int, int, int, int]]:
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    out = []
    for n, (q, a) in enumerate(whole):
        if q % 3 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for m, (i, b) in enumerate(whole) if m != n and len(a) == len(b))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [60, 10_000])
def test_same_as_comparing_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vectors, "QUERY_ROWS", 50)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 16)
    monkeypatch.setattr(vectors, "PROBES", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.2).tolist()) for i in range(300)]
    rows += [(i, rows[i][1]) for i in range(0, 40)] + [(400 + i, [0.5] * 6) for i in range(40)] + [(900, [1.0, 2.0]), (903, [1.0, 1.0])]
    odd = [(3, None), (6, [None] * 6), (9, [math.nan] * 6), (12, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    got = vectors.top_matches(table, F.col("vec_id") % 3 == 0, k=7, shard_rows=shard_rows).collect()
    assert sorted(map(tuple, got)) == plain_top(rows, 7)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = vectors.top_matches(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2048), (0, 2, 3, -4096)]
    assert vectors.top_matches(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_leaves_hold_their_boxes():
    points = np.random.default_rng(3).normal(size=(1000, 4))
    tree = vectors.build(points, 30)
    assert sorted(tree.order) == list(range(1000)) and np.diff(tree.starts).max() <= 30
    for i, (a, b) in enumerate(zip(tree.starts, tree.starts[1:])):
        own = points[tree.order[a:b]]
        assert (own.min(axis=0) == tree.low[i]).all() and (own.max(axis=0) == tree.high[i]).all()
