"""Alignment of two tokenizers: which tokens of a byte-level BPE and of a sentence-piece model cover the same bytes.

Neither tokenizer joins a single space to the word before it.  So the tokens of a text are those of its words in a row, and
every end of a word is a common end of tokens.  The distinct words of many texts are therefore aligned together, and a text
sums its words.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, read_corpus
from adlake.llm.pieces import byte_level_ids, byte_tokenizer, cut, listed

#: Characters of text whose words are looked up together.
CHUNK_CHARS = 10_000_000
#: Words tokenized at once.
BATCH_WORDS = 20_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_BYTE = re.compile(r"<0x[0-9A-F]{2}>")


@functools.cache
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """A sentence-piece model and the number of bytes of each id, where its space mark stands for a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, np.array([1 if _BYTE.fullmatch(p) else len(p.replace("▁", " ").encode()) for p in pieces])


def kept_whole(text: str, model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the model gives back a text, and the space it adds, byte for byte; false for a text without characters."""
    return bool(text) and model.normalize(text).replace("▁", " ") == f" {text}"


def token_rows(words: list[str], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its word, id, and the bytes it covers, counted through all words."""
    ids, sizes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for start in range(0, len(words), BATCH_WORDS):
        own, starts = encode(words[start:start + BATCH_WORDS])
        ids.append(own.astype(np.int64))
        sizes.append(np.diff(starts))
    flat = np.concatenate(ids)
    end = np.cumsum(lengths[flat])
    return pd.DataFrame({"word": np.repeat(np.arange(len(words)), np.concatenate(sizes)), "at": end - lengths[flat], "end": end, "id": flat})


def tokenized(words: list[str], byte_file: str, piece_file: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The tokens of both tokenizers for each word with a space before it."""
    second, sizes = piece_tokenizer(piece_file)

    def pieces(part: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = second.encode(part, num_threads=1)
        return np.fromiter(chain.from_iterable(found), dtype=np.int64), np.cumsum([0, *map(len, found)])

    return (token_rows(words, lambda part: byte_level_ids(byte_file, [f" {w}" for w in part]), byte_tokenizer(byte_file)[1]),
            token_rows(words, pieces, sizes))


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word and linked ids of every two tokens that share a byte: the one that starts later starts inside the other.

    A link is one number, the first tokenizer's id times 2**32 plus the other id.
    """
    of_a = pd.merge_asof(a, b, on="at", by="word", suffixes=("", "_over"))
    of_b = pd.merge_asof(b, a.assign(start=a["at"]), on="at", by="word", suffixes=("", "_over"))
    of_b = of_b[of_b["at"] != of_b["start"]]  # tokens that start together are linked already
    return (np.concatenate([of_a["word"], of_b["word"]]),
            np.concatenate([of_a["id"] * 2 ** 32 + of_a["id_over"], of_b["id_over"] * 2 ** 32 + of_b["id"]]))


def groups(a: pd.DataFrame, b: pd.DataFrame, words: int) -> tuple[np.ndarray, list[str]]:
    """How many groups common ends of tokens cut each word into, and the groups as text."""
    ends_a, ends_b = a["end"].to_numpy(), b["end"].to_numpy()
    shared = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
    sides = []
    for ids, ends in ((a["id"], ends_a), (b["id"], ends_b)):
        texts, cuts = list(map(str, ids.tolist())), np.searchsorted(ends, ends_a[shared], side="right").tolist()
        sides.append([texts[i] if j == i + 1 else ",".join(texts[i:j]) for i, j in zip([0, *cuts], cuts)])
    both = [f"{x}|{y}" for x, y in zip(*sides)]
    sizes = np.bincount(a["word"][shared], minlength=words)
    cuts = np.cumsum(sizes).tolist()
    return sizes, [";".join(both[i:j]) for i, j in zip([0, *cuts], cuts)]


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """How the tokens of two tokenizers cover each text: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    Both tokenize a space and the text.  Bytes where tokens of both end cut them into groups, written as
    ``a1,a2|b1;a3|b2,b3``; the last column is the SHA-256 of that.  Links are the pairs of tokens that share a byte.  A link
    counts as often as the corpus holds its two ids linked (``count_sum``), and is best if no pair with its second id counts
    more (``n_best``).  Texts that are null, empty or not kept byte for byte by the sentence-piece model have no tokens:
    zeros and an empty last column.  One row per input row; an empty table stays empty.  Both files lie on the driver;
    Spark ships them to the executors.

    Texts are dealt into chunks, and a chunk's distinct words are aligned once to count its links and once more to
    weigh them, which takes less room than to keep or shuffle them: most distinct words are rare.
    """
    for path in (byte_file, piece_file):
        docs.sparkSession.sparkContext.addFile(path)
    names = os.path.basename(byte_file), os.path.basename(piece_file)
    chunks = -(-(docs.agg(F.sum(F.length("text"))).first()[0] or 1) // chunk_chars)
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def split(rows: pd.DataFrame) -> tuple[list[np.ndarray], int, pd.DataFrame, pd.DataFrame]:
        """The places of each text's words among the distinct ones, the number of these, and their tokens."""
        files = [SparkFiles.get(name) for name in names]
        model = piece_tokenizer(files[1])[0]
        kept = np.array([kept_whole(t, model) for t in rows["text"]], dtype=bool)
        words, starts = cut(rows["text"][kept].tolist())
        found = words.dictionary_encode()
        own, at = iter(np.split(found.indices.to_numpy(), starts[1:-1])), np.empty(0, dtype=np.int32)
        distinct = listed(found.dictionary)
        return [next(own) if k else at for k in kept], len(distinct), *tokenized(distinct, *files)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        at, words, a, b = split(rows)
        times = np.bincount(np.concatenate(at), minlength=words)
        word, link = overlaps(a, b)
        found = pd.DataFrame({"pair": link, "n": times[word]}).groupby("pair", as_index=False).sum()
        return found.assign(chunk=rows["chunk"].iloc[0])

    def measure(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        at, words, a, b = split(rows)
        word, link = overlaps(a, b)
        known = known.sort_values("pair")
        of_link = np.searchsorted(known["pair"], link)
        sizes, texts = groups(a, b, words)
        counts = np.stack([np.bincount(a["word"], minlength=words), np.bincount(b["word"], minlength=words), sizes,
                           np.bincount(word, minlength=words), *(summed(word, known[c].to_numpy()[of_link], words) for c in ("best", "n"))], axis=1)
        out = [(*counts[own].sum(axis=0).tolist(), hashlib.sha256(";".join([texts[i] for i in own.tolist()]).encode()).hexdigest() if len(own) else "") for own in at]
        return pd.concat([rows[["doc_id"]].reset_index(drop=True), pd.DataFrame(out, columns=[*COUNTS, "groups_sha256"])], axis=1)

    found = checkpointed(dealt.groupBy("chunk").applyInPandas(count, "chunk long, pair long, n long"))
    counts = found.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    weights = counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    return dealt.groupBy("chunk").cogroup(found.select("chunk", "pair").join(weights, "pair").groupBy("chunk")).applyInPandas(
        measure, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string")


def summed(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Exact sums of whole numbers for each group."""
    out = np.zeros(groups, dtype=np.int64)
    np.add.at(out, group, values)
    return out


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every text of ``documents``; ``tokenizers`` defaults to the folder that TOKENIZER_DIR names."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_corpus(spark, folder, "documents", "doc_id", "text"),
                             f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
