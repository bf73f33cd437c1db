"""Toxic text: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, free_names, read_corpus

#: n-gram lengths in UTF-8 bytes, and the width of their hash.
GRAMS = (4, 5, 6, 7, 8)
HASH_BITS = 20
#: Labelled texts that a model is fitted on at most, chosen by a hash of their doc_id.
MAX_LABELLED = 30_000
FEATURES = 3_000
THRESHOLD = 0.7
#: Bytes of text looked at in one numpy pass.
CHUNK = 1 << 21
_GAP = b"\0" * max(GRAMS)
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Model:
    """A weight for each kept n-gram hash (log-count ratio times its linear coefficient), and the bias."""
    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def text_grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-gram hashes of whole texts, joined piece by piece, for each n-gram length.

    Yields the position of a piece's first text, where the n-grams of each of its texts end, and all
    hashes in order.  Letters are lower-cased and ASCII punctuation counts as a space, so n-grams see
    word boundaries; an n-gram belongs to the text that holds its last byte, and none spans two texts.
    """
    start = 0
    while start < len(texts):
        parts, size, end = [_GAP], 0, start
        while end < len(texts) and (end == start or size < CHUNK):
            part = (texts[end] or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED) + _GAP
            parts.append(part)
            size, end = size + len(part), end + 1
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        ends = len(_GAP) + np.cumsum([len(p) for p in parts[1:]])
        rolling = data.astype(np.uint32)
        for n in range(2, max(GRAMS) + 1):
            rolling = rolling[:-1] * np.uint32(0x01000193) + data[n - 1:]
            if n in GRAMS:
                yield start, ends - (n - 1), (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
        start = end


def present(texts: list[str | None], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``hashes`` each text holds: (text position, position in hashes), each pair once."""
    place = np.full(1 << HASH_BITS, -1, dtype=np.int32)
    place[hashes] = np.arange(len(hashes))
    pairs = [np.empty(0, dtype=np.int64)]
    for start, ends, grams in text_grams(texts):
        found = place[grams]
        at = np.flatnonzero(found >= 0)
        pairs.append(np.unique((start + np.searchsorted(ends, at, side="right")) * len(hashes) + found[at]))
    both = np.unique(np.concatenate(pairs))
    return both // max(len(hashes), 1), both % max(len(hashes), 1)


def gram_counts(texts: Iterator[str | None]) -> np.ndarray:
    """In how many of the texts each n-gram hash occurs."""
    counts, place = np.zeros(1 << HASH_BITS, dtype=np.int64), np.zeros(1 << HASH_BITS, dtype=np.int64)
    for text in texts:
        grams = np.concatenate([g for _, _, g in text_grams([text])])
        own = np.arange(len(grams))
        place[grams] = own  # the last occurrence of each n-gram stands for all
        np.add.at(counts, grams[place[grams] == own], 1)
    return counts


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, ratios: np.ndarray,
        penalty: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on present features scaled by their log-count ratios: weights and bias.

    Accelerated gradient descent on the log loss with a squared penalty; both labels weigh the same in total.
    The bias stays at -1 or below: a text without any telling n-gram is taken as clean.
    """
    n, k = len(toxic), len(ratios)
    share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    scale = ratios[columns]
    norm = np.bincount(rows, scale ** 2, minlength=n).max(initial=1.0) + 1.0
    w, bias = np.zeros(k), -1.0
    ahead, ahead_bias = w, bias
    for step in range(1, steps + 1):
        margin = np.bincount(rows, scale * ahead[columns], minlength=n) + ahead_bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * share
        rate = 4.0 / norm * 8
        new = ahead - rate * (np.bincount(columns, scale * error[rows], minlength=k) + penalty * ahead)
        new_bias = min(-1.0, ahead_bias - rate * error.sum())
        momentum = (step - 1) / (step + 2)
        ahead, ahead_bias = new + momentum * (new - w), new_bias + momentum * (new_bias - bias)
        w, bias = new, new_bias
    return w * ratios, bias


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: crc32 of its ID as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, features: int = FEATURES) -> Model:
    """Fit the classifier on texts of ``docs`` that ``labels`` (doc_id, toxic) marks outside the held-out third.

    At most ``max_labelled`` labelled doc_ids are used, the first by hash, so only a bounded table is
    broadcast and no text is shuffled.  Null labels and doc_ids are ignored; a doc_id labelled twice is toxic if
    either label says so.  With one label only, or none, every text gets the same score: 1 if all are toxic, else 0.
    """
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
                          .select("text", "label").repartition(12))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, sizes = np.zeros((2, 1 << HASH_BITS), dtype=np.int32), [0, 0]
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"][batch["label"] == label]
                totals[label] += gram_counts(texts)
                sizes[label] += len(texts)
        yield pd.DataFrame({"label": [0, 1], "texts": sizes, "counts": [t.tobytes() for t in totals]})

    counts, texts = np.zeros((2, 1 << HASH_BITS)), np.zeros(2)
    for part in sample.mapInPandas(count, "label int, texts long, counts binary").toLocalIterator():
        counts[part["label"]] += np.frombuffer(part["counts"], dtype=np.int32)
        texts[part["label"]] += part["texts"]
    if not texts.all():
        return Model(np.empty(0, dtype=np.int64), np.empty(0), 30.0 if texts[1] else -30.0)
    ratios = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    shares, overall = counts / texts[:, None], counts.sum(axis=0) / texts.sum()
    telling = np.where(counts.sum(axis=0) >= 3, (shares[1] - shares[0]) ** 2 / (overall * (1 - overall) + 1e-9), 0)
    hashes = np.sort(np.argsort(-telling, kind="stable")[:features])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, columns = present(batch["text"].tolist(), hashes)
            cuts = np.searchsorted(rows, np.arange(1, len(batch)))
            yield pd.DataFrame({"label": batch["label"], "columns": np.split(columns.astype(np.int32), cuts)})

    described = sample.mapInPandas(describe, "label int, columns array<int>").toPandas()
    rows = np.repeat(np.arange(len(described)), described["columns"].map(len))
    weights, bias = fit(rows, np.concatenate(described["columns"].tolist()).astype(np.int64),
                        described["label"].to_numpy(dtype=float), ratios[hashes])
    return Model(hashes, weights, float(bias))


def scores(texts: list[str | None], model: Model) -> np.ndarray:
    """Probability, from 0 to 1, that each text is toxic."""
    rows, columns = present(texts, model.hashes)
    margin = np.bincount(rows, model.weights[columns], minlength=len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_column(text: Column, model: Model) -> Column:
    """The toxicity score of a text column; null and empty texts are scored as texts without features."""
    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(texts.tolist(), model))

    return toxicity(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents whose score reaches ``threshold``; rows kept are unchanged."""
    score, = free_names(docs, "score")
    scored = docs.withColumn(score, score_column(F.col("text"), train(docs, labels)))
    return scored.where(F.col(score) < threshold).select(docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents``, having learned from two thirds of ``labels``."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text")
    model = train(docs, read_corpus(spark, folder, "labels", "doc_id", "toxic"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
