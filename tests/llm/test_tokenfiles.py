"""Range-coded token files: exact round trips of ids and texts made up here, and damage that is noticed."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlake.llm import rangecoder, tokenfiles
from adlake.session import run_folder


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 6), st.integers(1, 300), st.sampled_from([1, 3, 700, 65_536]), st.integers(0, 1000))
def test_round_trip_of_ids(blocks, length, values, seed):
    ids = np.random.default_rng(seed).integers(0, values, (blocks, length))
    assert (rangecoder.decode(rangecoder.encode(ids), length) == ids).all()


def test_blocks_are_independent_and_small():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 50_000, 40)
    ids = np.stack([np.tile(phrase, 52)[:rangecoder.LONGEST], rng.integers(0, 50_000, rangecoder.LONGEST)])
    both = rangecoder.encode(ids)
    assert both == [rangecoder.encode(row[None, :])[0] for row in ids]
    assert len(both[0]) < 0.1 * len(both[1])
    assert len(both[1]) < 2.1 * rangecoder.LONGEST  # random ids hardly need more than 16 bits


def test_ranges_part_the_whole():
    """In every state, the ids' parts of the range must lie side by side."""
    model = rangecoder.Mixture(1)
    rng = np.random.default_rng(2)
    for step in range(rangecoder.LONGEST):
        model.predict()
        if step % 500 == 0 or step == rangecoder.LONGEST - 1:
            parts = [tuple(int(x[0]) for x in model.interval(np.array([i]))) for i in range(0, 65_536, 977)]
            assert all(width > 0 for _, width in parts)
            for i, (start, width) in zip(range(0, 65_536, 977), parts):
                assert model.find(np.array([start]))[0] == i == model.find(np.array([start + width - 1]))[0]
        model.learn(np.array([rng.integers(0, 5)]))


def made_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeilmnorst", k=rng.randint(1, 8)))
    rows = [(i * 7 % 1009, rng.choice([" ", "  ", "\n"]).join(word() for _ in range(rng.randint(0, 80)))) for i in range(500)]
    return rows + [(None, None), (5000, ""), (5000, "twice"), (5001, "long " * 50_000 + "<|endoftext|>")]


def test_documents_come_back(spark, monkeypatch):
    monkeypatch.setattr(tokenfiles, "BATCH_CHARS", 3_000)
    rows = made_documents()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    path = run_folder(spark, "test-tokens")
    tokenfiles.write_tokens(docs, tokenfiles.english_tokenizer(), path)
    tokenizer = Tokenizer.from_file(tokenfiles.english_tokenizer())
    tokenizer.encode_special_tokens = True
    expected = sorted((i is not None, i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    got = sorted(tokenfiles.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert [r.doc_id for r in got] == [i if known else None for known, i, _ in expected]
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    damaged = spark.read.parquet(path).withColumn("checks", F.transform("checks", lambda c: c + 1))
    damaged.write.parquet(path + "-damaged")
    with pytest.raises(Exception, match="are damaged"):
        tokenfiles.read_tokens(spark, path + "-damaged").collect()


def test_no_documents(spark):
    path = run_folder(spark, "test-tokens")
    tokenfiles.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenfiles.english_tokenizer(), path)
    assert tokenfiles.read_tokens(spark, path).collect() == []
