"""BPE ids against the tiktoken library, and exact round trips, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest
import tiktoken

import corpus_pipeline
from adlake.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coder():
    return bpe.Codec(bpe.read_ranks(bpe.multilingual_ranks()))


def made_texts() -> list[str]:
    rng = random.Random(2)
    odd = ["", " ", "  ", "a", "a  b", "a \n b", "a  \n b", "\n\n x", " x ", "it's we'll I'D", "12 345x", "x  y\x1f z", "naïve Ünïcode 漢字 🙂🙂",
           "a" * 5000, "ab" * 700 + "c", "".join(rng.choices("aeinrst", k=600)), "=" * 300, "<|endoftext|>"]
    letters = "abcdeilmnorstu   \n\té-.,'0123ß中🙂 "
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(300)]


def test_same_ids_as_the_library(coder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    texts = made_texts()
    got = coder.encode(texts)
    assert [g.tolist() for g in got] == [library.encode_ordinary(t) for t in texts]
    assert [d.decode() for d in coder.decode(got)] == texts
    assert [g.tolist() for g in coder.encode(texts[::-1])] == [g.tolist() for g in got[::-1]]


def test_every_row_is_encoded(spark):
    rows = [(1, "hello there"), (1, "hello there"), (None, None), (3, ""), (4, "long word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranks = bpe.multilingual_ranks()
    out = sorted(bpe.decoded(bpe.encoded(docs, ranks), ranks).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, bytes(r.decoded).decode()) for r in out] == [(None, ""), *rows[:2], *rows[3:]]
    assert bpe.token_digests(docs.limit(0), ranks).collect() == []


def test_digests_of_ids_and_decoded_bytes(spark, coder):
    rows = [(1, "hello there"), (2, None), (3, "")]
    out = {r.doc_id: r for r in bpe.token_digests(spark.createDataFrame(rows, "doc_id long, text string"), bpe.multilingual_ranks()).collect()}
    for doc_id, text in rows:
        ids = coder.encode([text or ""])[0].tolist()
        assert out[doc_id].n_tokens == len(ids)
        assert out[doc_id].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert out[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_pipeline_decodes_its_ids(spark, coder):
    rows = [(1, "hello there"), (2, None), (3, "naïve 漢字")]
    out = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: (r.ids, r.decoded_sha256) for r in out} == {
        i: (coder.encode([t or ""])[0].tolist(), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def leftmost_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids after merging the leftmost pair of the lowest rank, one pair at a time."""
    parts = [bytes([b]) for b in word]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        _, i = min(found)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_long_words_merge_like_short_ones(coder):
    rng = random.Random(5)
    words = [bytes(rng.choices(letters, k=size)) for size in range(bpe.LONG_WORD - 3, bpe.LONG_WORD + 5)
             for letters in (b"a", b"ab", b"=-", b"aeinrst", bytes(range(97, 123)))]
    ids, starts = coder.encode_words(words)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [leftmost_merges(w, coder.ranks) for w in words]
