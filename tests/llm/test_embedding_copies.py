"""Near-duplicate embeddings against comparing every pair, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adlake.llm import embedding_copies as copies


def plain_groups(rows: list[tuple]) -> list[tuple]:
    """Links, component and kept mark of each row by comparing all pairs."""
    good = lambda v: v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    near = [[j for j, (_, m, w) in enumerate(rows) if i != j and l is not None and l == m and good(v) and good(w) and len(v) == len(w)
             and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, (_, l, v) in enumerate(rows)]
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, open_rows = {i}, [i]
        while open_rows:
            new = set(near[open_rows.pop()]) - seen
            seen |= new
            open_rows += new
        lowest = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(near[i]), lowest, vec_id == lowest))
    return sorted(out, key=str)


@pytest.mark.parametrize("tile_rows", [40, 10_000])
def test_same_as_comparing_all(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(copies, "BLOCK", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    rows = [(i, i % 2, (centres[i % 30] + rng.normal(size=24) * spread).tolist())
            for i, spread in enumerate(rng.choice([0.05, 0.2, 0.3, 0.5], size=300))]
    rows += [(300 + i, i % 2, rows[i][2]) for i in range(20)] + [(400 + i, 1, [1e-100] * 24) for i in range(30)]
    rows += [(500, 0, [3.0, 4.0]), (501, 0, [4.0, 3.0]), (502, 1, [3.0, 4.0]), (503, None, [3.0, 4.0]), (504, 0, None), (505, 0, []),
             (506, 0, [0.0, -0.0]), (507, 0, [math.nan, 1.0]), (508, 0, [math.inf, 1.0]), (509, 0, [None, 1.0]), (None, 0, [3.0, 4.0]), (500, 0, [3.0, 4.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, item string")
    got = copies.embedding_groups(table, tile_rows=tile_rows).collect()
    assert sorted(map(tuple, got), key=str) == plain_groups(rows)


def test_empty_table(spark):
    assert copies.embedding_groups(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(6)
    units = rng.normal(size=(4000, 128))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units + rng.normal(size=units.shape) * 0.05
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    codes, factors = copies.encode(units)
    signs = (np.unpackbits(codes, axis=1) * 2.0 - 1) / np.sqrt(128)
    products = np.einsum("ij,ij->i", signs, near @ copies.rotation(128).T)
    truth = np.einsum("ij,ij->i", units, near)
    assert abs(np.mean(products / factors - truth)) < 0.005
    alike = truth >= 0.85
    assert alike.sum() > 1000
    least = copies.least_product(factors, 128, similar=0.85)
    assert (products >= least)[alike].all()
    others = np.einsum("ij,ij->i", signs, np.roll(near, 1, axis=0) @ copies.rotation(128).T)
    assert (others < least).mean() > 0.99
