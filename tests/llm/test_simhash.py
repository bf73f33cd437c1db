"""SimHash near-duplicates against a plain all-pairs comparison, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from adlake.llm import simhash
from adlake.llm.components import connected_components

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "ÄB cd ef gh", "äB cd ef gh"]
    for _ in range(12):
        base = [word() for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(6):
            base = [*base]
            base[rng.randrange(len(base))] = word()
            texts.append("\n".join(base))
    return texts + ["long " * 200_000, texts[9], texts[9]]


@pytest.mark.parametrize("text", made_texts()[:20])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, 4)))}
    kept = simhash.without_near_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_groups(prints, 4)))


def test_repeated_and_null_ids(spark):
    rows = [(None, "a b c d e", "x"), (3, "a b c d e", "x"), (3, "a b c d e", "x"), (3, "q r s t u v", "y"), (None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert simhash.document_groups(docs).count() == 5
    assert sorted(map(str, simhash.without_near_copies(docs).collect())) == sorted(
        map(str, spark.createDataFrame([rows[1], rows[3], rows[4]], DOCS).collect()))
    assert simhash.document_groups(docs.limit(0)).collect() == []
    assert simhash.without_near_copies(docs.limit(0)).collect() == []


def test_small_tiles_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 63, (30, 2))})
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    links = simhash.linked_fingerprints(table, distance=4, tile_rows=20)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_groups(prints, 4)
    assert [roots.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(301)} | {500: 500, 501: 500}
