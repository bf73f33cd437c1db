"""Mixing documents to target weights when each belongs to several domains in part."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, free_names, read_corpus

#: Shares of the tokens of the mixed corpus, by domain.
WEIGHTS = {"de": 0.14, "en": 0.60, "es": 0.12, "fr": 0.12, "junk": 0.02}
#: Domains that may be thinned out; documents of the others are never cut.
THINNED = ("junk",)
#: Labelled texts that the classifier is fitted on at most, chosen by a hash of their doc_id.
MAX_LABELLED = 20_000
#: A document is thinned out only if it belongs to such domains with at least this probability.
SURE = 0.8
BUCKETS = 1024


def profile(text: str | None) -> tuple[np.ndarray, int]:
    """A text's byte-pair profile of unit length, and its number of words (tokens parted by ASCII white space)."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.zeros(BUCKETS, dtype=np.float32), 0
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    words = int(np.count_nonzero(blank[:-1] & ~blank[1:])) + int(not blank[0])
    pairs = data[:-1].astype(np.uint16) * np.uint16(40503) + data[1:].astype(np.uint16) * np.uint16(18757)
    counts = np.sqrt(np.bincount(pairs >> np.uint16(6), minlength=BUCKETS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1.0), words


def fit(x: np.ndarray, domain: np.ndarray, domains: int, steps: int = 300, penalty: float = 1e-5) -> np.ndarray:
    """Multinomial logistic regression on profiles that end with a 1; the last row of weights holds the biases."""
    truth = np.eye(domains, dtype=np.float32)[domain]
    w = ahead = np.zeros((x.shape[1], domains), dtype=np.float32)
    for step in range(1, steps + 1):
        gradient = x.T @ (softmax(x @ ahead) - truth) / len(x) + penalty * ahead
        new = ahead - 2.0 * gradient  # the loss bends by 1/2 times the squared row length, which is 2
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(docs: DataFrame, labels: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Fit the domain classifier on the texts of ``docs`` that ``labels`` (doc_id, domain) names.

    Of more than ``max_labelled`` labelled doc_ids the first by hash are used; a doc_id labelled twice takes the
    first of its domains by name.  Null and unknown domains are ignored.  Without labels all domains are equally likely.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).groupBy("doc_id")
              .agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"domain": rows["domain"], "profile": [profile(t)[0].tobytes() for t in rows["text"]]})

    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", "text")
                          .mapInPandas(describe, "domain string, profile binary"))
    size = sample.count()
    if not size:
        return np.zeros((BUCKETS + 1, len(domains)), dtype=np.float32)
    profiles, domain = np.ones((size, BUCKETS + 1), dtype=np.float32), np.zeros(size, dtype=np.int64)
    for i, row in enumerate(sample.toLocalIterator()):  # one partition at a time, so that the profiles are held once
        profiles[i, :-1], domain[i] = np.frombuffer(row["profile"], dtype=np.float32), domains.index(row["domain"])
    return fit(profiles, domain, len(domains))


def membership_column(text: Column, model: np.ndarray) -> Column:
    """A text's number of tokens and its probability of belonging to each domain: (tokens, shares)."""
    @F.pandas_udf("tokens long, shares array<double>")
    def membership(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            described = [profile(t) for t in texts]
            x = np.array([p for p, _ in described], dtype=np.float32).reshape(-1, BUCKETS)
            yield pd.DataFrame({"tokens": [n for _, n in described],
                                "shares": list(softmax(x @ model[:-1] + model[-1]).astype(float))})

    return membership(text)


def rate_column(shares: Column, steps: list[np.ndarray], cut: np.ndarray) -> Column:
    """A document's rate after the given gradient steps: it starts at 1 and never falls below its floor.

    The floor is 0 for documents that surely belong to the domains of the mask ``cut``, and 1 for the others.
    """
    floor = F.when(sum((shares[int(i)] for i in np.flatnonzero(cut)), F.lit(0.0)) >= SURE, 0.0).otherwise(1.0)
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(floor, rate - sum(shares[i] * F.lit(float(s)) for i, s in enumerate(step)))
    return rate


def fit_rates(members: DataFrame, targets: np.ndarray | None, weights: np.ndarray, cut: np.ndarray,
              rounds: int = 20, tolerance: float = 1e-4) -> list[np.ndarray]:
    """Projected-gradient steps to document rates whose expected tokens in each domain match the targets.

    ``members`` has (tokens, shares).  Minimises the squared distance of the domain totals from ``targets``.
    Every round sums the totals over all documents in Spark; only these few numbers reach the driver.  A step is
    scaled by the inverse of the domains' overlap, so few rounds are needed, and a document's rate follows from
    its shares and the steps alone, so no table is rewritten between rounds.  Without ``targets``, they are the
    smallest totals in proportion to ``weights`` that thin out no domain but those of the mask ``cut``; documents
    outside these domains are never cut, so the fit ends where the totals no longer come closer.
    """
    k, steps = len(weights), []
    tokens, shares = F.col("tokens").cast("double"), F.col("shares")
    overlaps = members.agg(*[F.sum(tokens * shares[i] * shares[j]).alias(f"o{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    overlap = np.array([[overlaps[f"o{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(k)] for i in range(k)])
    totals = overlap.sum(axis=1)  # shares sum to 1
    if not totals.sum():
        return steps
    if targets is None:
        targets = weights * max(totals[i] / weights[i] for i in range(k) if not cut[i])
    for _ in range(rounds):
        miss = totals - targets
        if np.abs(miss).max() <= tolerance * targets.sum():
            break
        steps.append(np.linalg.lstsq(overlap, miss, rcond=1e-6)[0])
        now = members.agg(*[F.sum(tokens * shares[i] * rate_column(shares, steps, cut)).alias(f"t{i}") for i in range(k)]).first()
        before, totals = totals, np.array([x or 0.0 for x in now])
        if np.abs(totals - before).max() <= tolerance * targets.sum():
            break
    return steps


def planned_mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS,
                thinned: tuple[str, ...] = THINNED) -> tuple[np.ndarray, Callable[[Column], Column], DataFrame]:
    """The fitted classifier, the rate of a document by its shares, and each row's (doc_id, spread, tokens, shares)."""
    domains = sorted(weights)
    model = train(docs, labels, domains)
    members = checkpointed(docs.select("doc_id", spread(docs).alias("spread"), membership_column(F.col("text"), model).alias("m"))
                           .select("doc_id", "spread", "m.tokens", "m.shares"))
    share, cut = np.array([weights[d] for d in domains]), np.array([d in thinned for d in domains])
    steps = fit_rates(members, None, share / share.sum(), cut)
    return model, lambda shares: rate_column(shares, steps, cut), members


def spread(docs: DataFrame) -> Column:
    """A number from 0 to 1 by which documents of one rate differ in whether they get one more copy."""
    return F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1_000_003)) / 1_000_003.0


def copies_column(rate: Column, spread: Column) -> Column:
    """Whole copies that a rate stands for: its fraction is one more copy for that share of the documents."""
    return F.floor(rate + spread).cast("int")


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS, thinned: tuple[str, ...] = THINNED) -> DataFrame:
    """The documents in the numbers of copies that bring each domain to its share; columns stay as they are.

    Texts without words have no tokens to weigh and are treated by the classifier's base rates.  An empty table stays empty.
    """
    model, rate, _ = planned_mix(docs, labels, weights, thinned)
    member, copy = free_names(docs, "member", "copy")
    copies = copies_column(rate(F.col(member)["shares"]), spread(docs))
    return (docs.withColumn(member, membership_column(F.col("text"), model))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(docs.columns))


def language_or_junk(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled domains of documents: ``junk`` where ``quality`` is 0, else the document's language."""
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    return docs.select("doc_id", "lang").join(marks, "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, "junk").otherwise(F.col("lang")).alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate and copies of every document of ``documents`` that bring the corpus to the target weights."""
    docs = read_corpus(spark, folder, "documents", "doc_id", "text", "lang")
    labels = language_or_junk(docs, read_corpus(spark, folder, "labels", "doc_id", "quality"))
    _, rate, members = planned_mix(docs, labels)
    shares = F.map_from_arrays(F.array(*map(F.lit, sorted(WEIGHTS))), "shares").alias("domains")
    return members.select("doc_id", "tokens", shares, rate(F.col("shares")).alias("rate"), "spread").withColumn(
        "copies", copies_column(F.col("rate"), F.col("spread"))).drop("spread")
