"""Fingerprints of made-up documents and of their neighbours in descending order."""

from __future__ import annotations

import hashlib
import random

from adlake.llm import digests


def made_text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(1, 9))) for _ in range(n))


def test_likeness_follows_edits():
    rng = random.Random(1)
    base, other = made_text(rng, 800), "".join(rng.choices("uvwxyz. ", k=5000))
    near, half = base.replace("a", "e", 20), digests.edited(base, other)
    marks = [digests.fingerprint(t.encode()) for t in (base, near, half, other)]
    scores = [digests.likeness(marks[0], m) for m in marks]
    assert scores[0] == 1.0 and 1 > scores[1] > scores[2] > scores[3] >= 0


def test_pieces_do_not_change_a_fingerprint(monkeypatch):
    data = made_text(random.Random(2), 500).encode()
    whole = digests.fingerprint(data)
    for piece in (1, 7, 1000, len(data) - 1):
        monkeypatch.setattr(digests, "PIECE", piece)
        assert digests.fingerprint(data) == whole


def test_next_document(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 700)
    rows = {i: rng.choice([None, "", made_text(rng, rng.randint(1, 50))]) for i in ids}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, block string")
    dealt = digests.with_next(docs, rows_per_block=40)
    assert dealt.select("block").distinct().count() > 10
    out = {r.doc_id: r for r in digests.compare_neighbours(docs).collect()}
    order = sorted(ids, reverse=True)
    for i, follower in zip(order, order[1:] + order[:1]):
        text, following = rows[i] or "", rows[follower] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert out[i].n_chars == len(text)
        assert out[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert out[i].fingerprint == digests.fingerprint(text.encode()).hex()
        assert out[i].near_next == digests.likeness(*(bytes.fromhex(out[j].fingerprint) for j in (i, follower)))


def test_small_blocks_chain(spark, monkeypatch):
    rows = [(i % 90, f"text {i}") for i in range(180)] + [(None, "x"), (None, "y"), (5, "text 5"), (5, "text 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = sorted(map(str, digests.compare_neighbours(docs).collect()))
    dealt = digests.with_next
    monkeypatch.setattr(digests, "with_next", lambda d: dealt(d, rows_per_block=9))
    assert sorted(map(str, digests.compare_neighbours(docs).collect())) == plain
    assert len(plain) == len(rows)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    one, = digests.compare_neighbours(docs).collect()
    assert one.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and one.near_next == 1.0
    assert digests.compare_neighbours(docs.limit(0)).collect() == []
