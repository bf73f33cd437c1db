"""Byte-level BPE encoding and decoding with recursive SQL over each partition's distinct words."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from adlake.llm.frames import read_corpus
from adlake.llm.pieces import PieceCache, gathered

#: Unicode white space, as the split pattern means it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How texts fall into words before any merge; a word never joins with its neighbours.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Words of more bytes are merged step by step in tables, since a recursive query keeps every step's rows.
LONG_WORD = 128
#: Distinct words encoded by one query.
WORDS_AT_ONCE = 20_000

#: ``place`` is a word's number and, in its lower 20 bits, a token's position in the word.
_RECURSIVE = """
WITH RECURSIVE state(place, id, step) AS (
    SELECT (word::BIGINT << 20) + pos, id, 0 FROM parts
    UNION ALL
    SELECT s.place, CASE WHEN s.place & 1048575 = (b.best >> 20) & 1048575 THEN (b.best >> 40)::INT ELSE s.id END, s.step + 1
    FROM state s JOIN (
        SELECT p.place >> 20 AS word, min((m.merged::BIGINT << 40) + ((p.place & 1048575) << 20) + (p.next_place & 1048575)) AS best
        FROM (SELECT place, id, lead(place) OVER w AS next_place, lead(id) OVER w AS next_id FROM state WINDOW w AS (ORDER BY place)) p
        JOIN merges m ON m.first = p.id AND m.second = p.next_id
        WHERE p.place >> 20 = p.next_place >> 20
        GROUP BY p.place >> 20) b ON s.place >> 20 = b.word
    WHERE s.place & 1048575 <> b.best & 1048575)
SELECT (place >> 20)::INT AS word, id FROM state QUALIFY step = max(step) OVER (PARTITION BY place >> 20) ORDER BY place"""

#: One round for long words: every occurrence of the lowest-ranked pair, from the left, without overlaps.
_ROUND = """
CREATE OR REPLACE TEMP TABLE merged_parts AS
WITH pairs AS (SELECT word, pos, id, lead(id) OVER (PARTITION BY word ORDER BY pos) AS next_id FROM long_parts),
ranked AS (SELECT p.*, m.merged, min(m.merged) OVER (PARTITION BY word) AS best
           FROM pairs p LEFT JOIN merges m ON m.first = p.id AND m.second = p.next_id),
runs AS (SELECT *, coalesce(merged = best, false) AS hit, row_number() OVER (PARTITION BY word ORDER BY pos) AS n FROM ranked),
taken AS (SELECT *, hit AND (n - coalesce(max(CASE WHEN NOT hit THEN n END) OVER (PARTITION BY word ORDER BY pos), 0)) % 2 = 1 AS take
          FROM runs)
SELECT word, pos, CASE WHEN take THEN best ELSE id END AS id FROM taken
QUALIFY NOT coalesce(lag(take) OVER (PARTITION BY word ORDER BY pos), false)"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line); ranks are the ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes batches of texts by the ranks of one vocabulary.

    Each distinct piece of text is split into words once and each distinct word of a batch is encoded once,
    so the queries see a small part of the text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self._table("merges", pd.DataFrame(merges, columns=["first", "second", "merged"], dtype=np.int32))
        self._table("vocabulary", pd.DataFrame({"id": np.array(list(ranks.values()), dtype=np.int32),
                                                "bytes": [token.decode("latin-1") for token in ranks]}))
        self.cache = PieceCache(self._encode_pieces)

    def _table(self, name: str, rows: pd.DataFrame) -> None:
        self.db.register("rows", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, sizes = self.cache.encode(texts)
        return np.split(ids, np.cumsum(sizes)[:-1]) if texts else []

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words: dict[str, int] = {}
        codes, counts = [], [0]
        for piece in pieces:
            found = WORDS.findall(piece)
            codes += [words.setdefault(word, len(words)) for word in found]
            counts.append(len(found))
        ids, starts = self.encode_words([w.encode("utf-8", "replace") for w in words])
        flat, sizes = gathered(ids, starts, np.array(codes, dtype=np.int64))
        return flat, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids start and the last one's end."""
        whole = np.array([self.ranks.get(w, -1) for w in words], dtype=np.int32)
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        short = np.flatnonzero((whole < 0) & (sizes <= LONG_WORD))
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        for i in range(0, len(short), WORDS_AT_ONCE):
            found.append(self._run(words, short[i:i + WORDS_AT_ONCE], self._recursive))
        for i in np.flatnonzero((whole < 0) & (sizes > LONG_WORD)):
            found.append(self._run(words, np.array([i]), self._rounds))
        at, ids = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(at, kind="stable")
        return ids[order], np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(words)))]).astype(np.int64)

    def _run(self, words, chosen, merge) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(words[i]) for i in chosen])
        word = np.repeat(np.arange(len(chosen), dtype=np.int32), sizes)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        data = np.frombuffer(b"".join([words[i] for i in chosen]), dtype=np.uint8)
        self._table("parts", pd.DataFrame({"word": word, "pos": pos.astype(np.int32), "id": self.byte_ids[data]}))
        out = merge()
        return chosen[out["word"]], np.asarray(out["id"], dtype=np.int32)

    def _recursive(self) -> dict[str, np.ndarray]:
        return self.db.execute(_RECURSIVE).fetchnumpy()

    def _rounds(self) -> dict[str, np.ndarray]:
        self.db.execute("CREATE OR REPLACE TEMP TABLE long_parts AS SELECT * FROM parts")
        size = lambda table: self.db.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        before, now = -1, size("long_parts")
        while now != before:
            self.db.execute(_ROUND)
            self.db.execute("CREATE OR REPLACE TEMP TABLE long_parts AS SELECT * FROM merged_parts")
            before, now = now, size("long_parts")
        return self.db.execute("SELECT word, id FROM long_parts ORDER BY word, pos").fetchnumpy()

    def decode(self, sequences: list[np.ndarray]) -> list[bytes]:
        """The bytes of each id sequence: ids join the vocabulary, and their bytes are put together in order.

        The query runs on one thread, which hands rows to the aggregate as sorted.
        """
        ids = np.concatenate([np.empty(0, dtype=np.int32), *sequences])
        rows = pd.DataFrame({"seq": np.repeat(np.arange(len(sequences)), [len(s) for s in sequences]),
                             "pos": np.arange(len(ids)), "id": ids})
        self.db.register("rows", rows)
        out = self.db.execute("""SELECT seq, string_agg(bytes, '') AS bytes FROM (
            SELECT seq, bytes FROM rows JOIN vocabulary USING (id) ORDER BY pos) GROUP BY seq""").fetchnumpy()
        decoded = dict(zip(out["seq"].tolist(), out["bytes"].tolist()))
        return [decoded.get(i, "").encode("latin-1") for i in range(len(sequences))]


_codecs: dict[str, Codec] = {}


def codec(rank_file: str) -> Codec:
    """This worker's codec for a rank file that was sent with ``SparkContext.addFile``."""
    if rank_file not in _codecs:
        _codecs[rank_file] = Codec(read_ranks(SparkFiles.get(rank_file)))
    return _codecs[rank_file]


def _with_codec(rows: DataFrame, rank_file: str, column: str, handle: Callable[[Codec, list], dict[str, list]], schema: str,
                size: Callable[[pd.Series], pd.Series], batch: int) -> DataFrame:
    """``doc_id`` and what ``handle`` makes of ``column``, about ``batch`` characters or ids at a time.

    All work on a row happens in one Python worker, so that a task never keeps a second codec in memory.
    """
    rows.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(name)
        for found in batches:
            for _, part in found.groupby(size(found[column]).cumsum() // batch):
                yield pd.DataFrame({"doc_id": part["doc_id"], **handle(coder, part[column].tolist())})

    return rows.select("doc_id", column).mapInPandas(run, f"doc_id long, {schema}")


def _characters(texts: pd.Series) -> pd.Series:
    return texts.str.len().fillna(0)


def encoded(docs: DataFrame, rank_file: str, batch: int = 2_000_000) -> DataFrame:
    """Token ids of every text: (doc_id, ids).

    ``rank_file`` is the path of the vocabulary's rank file on the driver; Spark ships it to the executors.
    One row per input row; null and empty texts have no ids.
    """
    return _with_codec(docs, rank_file, "text", lambda coder, texts: {"ids": coder.encode([t or "" for t in texts])},
                       "ids array<int>", _characters, batch)


def encoded_with_digests(docs: DataFrame, rank_file: str, batch: int = 2_000_000) -> DataFrame:
    """Encode every text and decode its ids again: (doc_id, ids, decoded_sha256), the digest being of the decoded bytes."""
    def both(coder: Codec, texts: list[str | None]) -> dict[str, list]:
        ids = coder.encode([t or "" for t in texts])
        return {"ids": ids, "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in coder.decode(ids)]}

    return _with_codec(docs, rank_file, "text", both, "ids array<int>, decoded_sha256 string", _characters, batch)


def decoded(tokens: DataFrame, rank_file: str, batch: int = 500_000) -> DataFrame:
    """The bytes that the ids of every row of (doc_id, ids) stand for: (doc_id, decoded).

    One row per input row; null and empty ids stand for no bytes.
    """
    return _with_codec(tokens, rank_file, "ids", lambda coder, ids: {"decoded": coder.decode([() if i is None else i for i in ids])},
                       "decoded binary", lambda ids: ids.map(lambda i: 0 if i is None else len(i)), batch)


def token_digests(docs: DataFrame, rank_file: str, batch: int = 2_000_000) -> DataFrame:
    """Encode every text and decode its ids: (doc_id, n_tokens, ids_sha256, decoded_sha256).

    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    sha256 = lambda data: hashlib.sha256(data).hexdigest()

    def digests(coder: Codec, texts: list[str | None]) -> dict[str, list]:
        ids = coder.encode([t or "" for t in texts])
        return {"n_tokens": [len(i) for i in ids], "ids_sha256": [sha256(i.astype("<u4").tobytes()) for i in ids],
                "decoded_sha256": [sha256(d) for d in coder.decode(ids)]}

    return _with_codec(docs, rank_file, "text", digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", _characters, batch)


def multilingual_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return token_digests(read_corpus(spark, folder, "documents", "doc_id", "text"), multilingual_ranks())
