"""Alignment of two tokenizers against tokenizing whole texts and comparing every pair of tokens, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from adlake.llm import alignment, pieces

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_rows(docs: list[tuple]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    found, counts = [], Counter()
    for doc_id, text in docs:
        a = [(i, len(first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text) if text else []:
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if b"".join(x for _, x in b) != f" {text}".encode() or not text:
            a = b = []
        spans, ends = [], []
        for side in (a, [(i, len(x)) for i, x in b]):
            at, own = 0, []
            for i, size in side:
                own.append((at, at + size, i))
                at += size
            spans.append(own)
            ends.append({e for _, e, _ in own})
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if max(s, t) < min(e, f)]
        counts.update(links)
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for s, _, i in own if start <= s < end) for own in spans))
            start = end
        found.append((doc_id, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return sorted([(d, a, b, len(g), len(l), sum(counts[p] == best[p[1]] for p in l), sum(counts[p] for p in l),
                    hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, a, b, g, l in found], key=str)


@pytest.mark.parametrize("chunk_chars", [300, 10_000_000])
def test_same_as_whole_texts(spark, chunk_chars):
    rng = random.Random(8)
    marks = ["the", "tokens", "überall", "naïve", "don't", "x1", "2024", "日本語", "🙂", "<|endoftext|>", "<s>", "<0x0A>", "...", "a b", "\x00", "　", "ﬁ"]
    gaps = [" ", " ", " ", " ", "  ", "   ", "\n", " \n", "\n ", "\t", "", "  "]
    texts = ["".join(rng.choice(marks) + rng.choice(gaps) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [" lead", "trail ", " ", "  ", "\n", "a", "", None, "with ▁ mark", "▁", "the the the", "the the the", "x" * 3000]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, word int")
    got = alignment.aligned_documents(docs, *FILES, chunk_chars=chunk_chars).collect()
    assert sorted(map(tuple, got), key=str) == plain_rows(rows)


def test_tables_without_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_documents(empty, *FILES).collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.aligned_documents(blank, *FILES).collect())) == [(1, *[0] * 6, ""), (2, *[0] * 6, "")]


def test_line_breaks_between_words_need_no_search_for_cuts(monkeypatch):
    handed, real = [], pieces.byte_tokenizer(FILES[0])
    pieces.letter_tokenizer(FILES[0])

    class Counted:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return real[0].encode_batch_fast(texts, **options)

    monkeypatch.setattr(pieces, "byte_tokenizer", lambda path: (Counted(), real[1]))
    first, _ = alignment.tokenized(["end.\nThen", "one\ntwo,"], *FILES)
    assert handed == []
    assert [first["id"][first["word"] == i].tolist() for i in range(2)] == [
        real[0].encode(w, add_special_tokens=False).ids for w in (" end.\nThen", " one\ntwo,")]
