"""Document fingerprints that stay alike under edits: quartiles of hashed byte-triplet counts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import read_corpus

BUCKETS = 256
#: Differences from here on count as unrelated.
FARTHEST = 256
PIECE = 1 << 20


def fingerprint(data: bytes) -> bytes:
    """A digest of 65 bytes: the length on a logarithmic scale, then each bucket's quartile in two bits.

    Every triplet of neighbouring bytes is hashed into one of 256 buckets, and so is every triplet that skips its
    third byte.  A bucket's two bits say in which quarter of all buckets its count falls.  Equal data have equal digests.
    """
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data), PIECE):
        part = np.frombuffer(data, dtype=np.uint8, count=min(PIECE + 3, len(data) - start), offset=start).astype(np.uint16)
        pairs = part[:-2] * np.uint16(0x9E37) + part[1:-1] * np.uint16(0x79B9) if len(part) > 2 else part[:0]
        for gap in (2, 3):
            size = min(PIECE, max(len(part) - gap, 0))
            mixed = (pairs[:size] ^ (part[gap:gap + size] * np.uint16(0x6A6D + 2 * gap)) ) * np.uint16(0xB5A5)
            counts += np.bincount(mixed >> np.uint16(8), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > cuts[None, :]).sum(axis=1, dtype=np.uint8).reshape(-1, 4)
    packed = quarters[:, 0] | quarters[:, 1] << 2 | quarters[:, 2] << 4 | quarters[:, 3] << 6
    return bytes([min(255, round(8 * math.log2(len(data) + 1)))]) + packed.astype(np.uint8).tobytes()


_CROSS = np.array([[sum(abs((a >> s & 3) - (b >> s & 3)) for s in (0, 2, 4, 6)) for b in range(256)] for a in range(256)], dtype=np.int64)


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, falling to 0 with the sum of quartile steps and the difference in length."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    difference = int(_CROSS[x[1:], y[1:]].sum()) + max(0, abs(a[0] - b[0]) - 1)
    return 1.0 - min(difference, FARTHEST) / FARTHEST


def with_next(docs: DataFrame, rows_per_block: int = 2_000) -> DataFrame:
    """Blocks of neighbouring documents in descending doc_id order, each followed by the next block's first document.

    Returns (block, guest, doc_id, tie, text); within a block, rows in the order (guest, doc_id descending, tie) have
    their next document right behind them.  Documents of one doc_id are ordered by a hash of their text, null doc_ids
    come last, and after the last document comes the first.  No window over all rows is needed: only the first
    document of each block, found by its ID, is sent twice.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("tie"), "text")
    n = docs.count()
    spark, blocks = docs.sparkSession, max(1, min(n // rows_per_block, 20_000))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks))) if blocks > 1 else []

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        found = len(cuts) - np.searchsorted(np.array(cuts), ids.to_numpy(dtype=float), side="right")
        return pd.Series(np.where(ids.isna(), len(cuts) + 1, found).astype(np.int32))

    place = F.struct(F.col("doc_id").isNull().alias("none"), (-F.col("doc_id")).alias("falling"), "tie")
    firsts = (docs.select("doc_id", "tie", block_of("doc_id").alias("block")).groupBy("block").agg(F.min(place).alias("first"))
              .orderBy("block").collect())  # one row for each block
    guests = [(r["block"], r["first"]["falling"], r["first"]["tie"], firsts[i - 1]["block"]) for i, r in enumerate(firsts)]
    table = spark.createDataFrame(guests, "block int, falling long, first_tie long, host int")
    first = (F.col("d.block") == F.col("g.block")) & (-F.col("doc_id")).eqNullSafe(F.col("falling")) & (F.col("tie") == F.col("first_tie"))
    marked = docs.withColumn("block", block_of("doc_id")).alias("d").join(F.broadcast(table).alias("g"), first, "left")
    seats = F.array(F.struct(F.col("d.block").alias("block"), F.lit(0).alias("guest")),
                    F.struct(F.col("host").alias("block"), F.lit(1).alias("guest")))
    return (marked.select(F.explode(F.when(F.col("host").isNull(), F.slice(seats, 1, 1)).otherwise(seats)).alias("seat"),
                          "doc_id", "tie", "text").select("seat.block", "seat.guest", "doc_id", "tie", "text"))


def edited(text: str, following: str) -> str:
    """The text whose last half (rounded down) gives way to as much of the beginning of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and their likeness to each other and to the next document.

    One row per input row; null texts count as empty; a single document is its own next one.  An empty table stays empty.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # (block, doc_id, text, fingerprint) that waits for the next row
        for rows in batches:
            out = []
            for block, guest, doc_id, text in zip(rows["block"], rows["guest"], rows["doc_id"], rows["text"]):
                text = text or ""
                mark = fingerprint(text.encode())
                if last and last[0] == block:
                    _, own_id, own, own_mark = last
                    changed = edited(own, text).encode()
                    new = fingerprint(changed)
                    out.append((own_id, len(own), hashlib.sha256(changed).hexdigest(), own_mark.hex(), new.hex(),
                                likeness(own_mark, new), likeness(own_mark, mark)))
                last = None if guest else (block, doc_id, text, mark)
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                               "near_edited", "near_next"])
            yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))

    dealt = with_next(docs).repartition("block").sortWithinPartitions("block", "guest", F.desc_nulls_last("doc_id"), "tie")
    return dealt.select("block", "guest", "doc_id", "text").mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document of ``documents`` and hold it against an edited text and its next document."""
    return compare_neighbours(read_corpus(spark, folder, "documents", "doc_id", "text"))
