"""Tokenizing distinct pieces once against tokenizing whole texts, on texts made up here."""

from __future__ import annotations

import os
import random

import numpy as np

from adlake.llm import pieces, rangecoder
from adlake.llm.tokenfiles import tokenizer_cache

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_texts() -> list[str]:
    rng = random.Random(6)
    marks = ["the", "Élan,", "über.", "ğ", "×", "naïve", "don't", "x1", "日本語", "🙂", "<|endoftext|>", "end.", "a,b", "end.\nÉtat", "one\ntwo,", "one\n\ntwo", "...", "\x00", "\x1c", "　", "ß,"]
    gaps = [" "] * 6 + ["  ", "\n", " \n", "\t", "", "\u00a0"]
    return ["".join(rng.choice(marks) + rng.choice(gaps) for _ in range(rng.randint(0, 40))) for _ in range(400)] + [" lead", "trail ", " ", "", "  "]


def test_same_ids_as_whole_texts():
    texts, tokenizer = made_texts(), pieces.byte_tokenizer(FILE)[0]
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time, all pieces are known
        ids, counts = tokenizer_cache(FILE).encode(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_recurring_pieces_are_tokenized_once():
    """Pieces that came up again stay remembered when too many others are forgotten."""
    handed = []

    def sizes(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        handed.extend(new)
        return np.array([len(p) for p in new], dtype=np.int32), np.arange(len(new) + 1)

    cache = pieces.PieceCache(sizes, kept=12)
    for i in range(20):
        ids, counts = cache.encode([f"start common {i}a {i}bb {i}ccc", "start"])
        assert ids.tolist() == [5, 7, *(len(str(i)) + n for n in (2, 3, 4)), 5] and counts.tolist() == [5, 1]
    assert handed.count("start") == handed.count(" common") == 1 and len(cache.pieces) < 20


def test_words_share_calls(monkeypatch):
    """Each call of the tokenizer costs as much as several words, so words must not be handed over one by one."""
    handed, real = [], pieces.letter_tokenizer(FILE)

    class Counted:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return real[0].encode_batch_fast(texts, **options)

    monkeypatch.setattr(pieces, "letter_tokenizer", lambda path: (Counted(), real[1]))
    ids, starts = pieces.byte_level_ids(FILE, [f" word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)])
    assert 0 < len(handed) <= 10 and len(starts) == 501 and starts[-1] == len(ids)


def test_line_breaks_between_words_need_no_search_for_cuts(monkeypatch):
    handed, real = [], pieces.byte_tokenizer(FILE)
    pieces.letter_tokenizer(FILE)

    class Counted:
        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return real[0].encode_batch_fast(texts, **options)

    monkeypatch.setattr(pieces, "byte_tokenizer", lambda path: (Counted(), real[1]))
    words = [" end.\nThen", " été,\nhiver.", " one\ntwo\nthree", " don't"]
    ids, starts = pieces.byte_level_ids(FILE, words)
    assert handed == [" don't"]
    assert [part.tolist() for part in np.split(ids, starts[1:-1])] == [real[0].encode(w, add_special_tokens=False).ids for w in words]


def test_shared_counts_make_blocks_smaller():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.01, (40, 300)), 5000) * 7  # some ids are far more frequent than others
    starts = rangecoder.shares(rangecoder.short_counts(ids))
    blocks = rangecoder.encode(ids, starts)
    assert (rangecoder.decode(blocks, 300, starts) == ids).all()
    assert sum(map(len, blocks)) * 8 < 9 * ids.size < 0.7 * 8 * sum(map(len, rangecoder.encode(ids)))
