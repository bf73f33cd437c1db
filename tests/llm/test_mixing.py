"""Soft-membership mixing on invented texts in two made-up languages and one kind of junk."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from adlake.llm import mixing

KINDS = {"ab": ["kalo", "miter", "sanvu"], "cd": ["öxqu", "jyzz", "wåx"], "junk": ["%%%", "###", "|"]}
WEIGHTS = {"ab": 0.5, "cd": 0.45, "junk": 0.05}


def made_rows() -> list[tuple[int, str, str]]:
    rng = random.Random(4)
    kinds = rng.choices(list(KINDS), weights=[6, 3, 1], k=400)
    return [(i, " ".join(rng.choices(KINDS[k], k=rng.randint(5, 60))), k) for i, k in enumerate(kinds)]


def test_profile_counts_words():
    for text in ["", "a", " a", "a ", "a  b\n\tc", "  "]:
        assert mixing.profile(text)[1] == len(text.split())


def test_totals_match_targets(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows if i % 2], "doc_id long, domain string")
    _, rate, members = mixing.planned_mix(docs, labels, WEIGHTS)
    out = members.select("tokens", "shares", rate(members["shares"]).alias("rate")).toPandas()
    totals = (np.array(out["shares"].tolist()) * (out["tokens"] * out["rate"]).to_numpy()[:, None]).sum(axis=0)
    assert totals / totals.sum() == pytest.approx([0.5, 0.45, 0.05], abs=0.005)
    assert (out["rate"] >= 0).all()
    kept = [r.doc_id for r in mixing.mixed(docs, labels, WEIGHTS).collect()]
    assert {i for i, _, k in rows if k != "junk"} <= set(kept)


def test_reported_copies_are_those_made(spark):
    rows = [(i, t, "ab" if i % 3 else "junk") for i, t, _ in made_rows()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = docs.select("doc_id", "domain")
    _, rate, members = mixing.planned_mix(docs, labels, WEIGHTS)
    said = {r.doc_id: r.copies for r in members.select("doc_id", mixing.copies_column(rate(members["shares"]), members["spread"]).alias("copies")).collect()}
    made = Counter(r.doc_id for r in mixing.mixed(docs, labels, WEIGHTS).collect())
    assert {i: n for i, n in said.items() if n} == made


def test_fit_reaches_the_least_loss():
    rng = np.random.default_rng(3)
    x = np.hstack([rng.random((300, 3)) / 2, np.ones((300, 1))]).astype(np.float32)
    domain = (x[:, 0] > x[:, 1]).astype(int) + (x[:, 2] > 0.4)
    w = mixing.fit(x, domain, 3, steps=20_000, penalty=0.01)
    slope = x.T @ (mixing.softmax(x @ w) - np.eye(3)[domain]) / 300 + 0.01 * w
    assert np.abs(slope).max() < 1e-4


def test_odd_rows(spark):
    rows = [(i, t, "x") for i, t, _ in made_rows()[:60]] + [(None, None, None), (7, "", "x"), (7, "%%% " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, member string")
    labels = spark.createDataFrame([(i, k) for i, _, k in made_rows()[:60]] + [(None, "ab"), (3, None), (4, "zz")], "doc_id long, domain string")
    out = mixing.mixed(docs, labels, WEIGHTS)
    assert out.columns == docs.columns and out.count() > 40
    assert mixing.mixed(docs.limit(0), labels, WEIGHTS).collect() == []
    assert mixing.mixed(docs, labels.limit(0), WEIGHTS).count() >= docs.count()
