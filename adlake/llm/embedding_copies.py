"""Near-duplicate embeddings: binary codes of randomly rotated vectors decide which pairs need an exact cosine.

A unit vector o is rotated at random and each coordinate is cut to its sign, which gives a code x of unit length.  With
the stored factor f = <x, o>, the number <x, q> / f is an unbiased estimate of <o, q> for any other unit vector q, and its
error falls with the square root of the number of bits (Gao and Long, 2024).  Pairs whose upper bound stays below the
wanted cosine are passed over; every other pair is computed exactly, so nothing below the threshold is ever linked.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.components import connected_components, merged_labels
from adlake.llm.frames import checkpointed, read_corpus
from adlake.session import bounded_broadcast

SIMILAR = 0.93
#: Width of the confidence bound in standard deviations of the estimate.
DEVIATIONS = 5.0
#: Vectors in a tile, and vectors of two tiles that are held against each other at once.
TILE_ROWS, BLOCK = 16_384, 1_024
#: Numbers gathered for exact products of single pairs; a block with more of them is multiplied as a whole.
GATHERED = 4_000_000
#: Labels whose sizes are broadcast; beyond that they are joined by a shuffle.
BROADCAST_LABELS = 100_000


def rotation(size: int) -> np.ndarray:
    """A random rotation of ``size`` numbers into whole 64-bit codes; the same for every task."""
    bits = -(-size // 64) * 64
    turn, corner = np.linalg.qr(np.random.default_rng(size).normal(size=(bits, bits)))
    return (turn * np.sign(np.diag(corner)))[:, :size]


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed sign code of each unit vector and its correction factor."""
    turned = units @ rotation(units.shape[1]).T
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def least_product(factors: np.ndarray, bits: int, similar: float = SIMILAR, deviations: float = DEVIATIONS) -> np.ndarray:
    """The product of a code with a vector from which the pair may reach ``similar``.

    The confidence bound allows the estimate to be wrong by so many standard deviations.  The angles between code, vector
    and neighbour bound the product without any doubt; in few dimensions this second bound is the tighter one.
    """
    error = deviations * np.sqrt(np.maximum(1 - factors ** 2, 0) / (bits - 1))
    certain = np.cos(np.minimum(np.arccos(np.clip(factors, -1, 1)) + np.arccos(similar), np.pi))
    return np.maximum(factors * similar - error, certain) - 1e-4  # products are taken in single precision


@dataclass(frozen=True)
class Side:
    """A tile of vectors: unit length, rotated, with their codes, factors and number of copies."""
    units: np.ndarray
    turned: np.ndarray
    codes: np.ndarray
    factors: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> Side:
        units = unit_vectors(rows["vector"])
        codes = np.frombuffer(b"".join(rows["code"]), dtype=np.uint8).reshape(len(rows), -1)
        return cls(units, (units @ rotation(units.shape[1]).T).astype(np.float32), codes, rows["factor"].to_numpy(), rows["copies"].to_numpy())


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to unit length in double precision, however large or small their numbers are."""
    values = np.stack(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def links(x: Side, y: Side, similar: float = SIMILAR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare two tiles, or a tile with itself: links and component of each vector of x, then of each other one of y."""
    same, bits = x is y, x.turned.shape[1]
    shift = 0 if same else len(x.units)
    found, label = np.zeros(shift + len(y.units), dtype=np.int64), np.arange(shift + len(y.units))
    least = least_product(x.factors, bits, similar).astype(np.float32)[:, None]
    for a in range(0, len(x.units), BLOCK):
        signs = (np.unpackbits(x.codes[a:a + BLOCK], axis=1).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(bits))
        for b in range(a if same else 0, len(y.units), BLOCK):
            i, j = np.nonzero(signs @ y.turned[b:b + BLOCK].T >= least[a:a + BLOCK])
            if same and a == b:
                i, j = i[i < j], j[i < j]
            left, right = x.units[a:a + BLOCK], y.units[b:b + BLOCK]
            cosine = (left @ right.T)[i, j] if len(i) * left.shape[1] > GATHERED else np.einsum("ij,ij->i", left[i], right[j])
            i, j = i[cosine >= similar] + a, j[cosine >= similar] + b
            if len(i):
                found[:len(x.units)] += np.bincount(i, y.copies[j], len(x.units)).astype(np.int64)
                found[shift:] += np.bincount(j, x.copies[i], len(y.units)).astype(np.int64)
                label = merged_labels(label, i, j + shift)
    return found, label


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of each label with code and factor: (item, label, vector, lowest, copies, size, code, factor)."""
    @F.pandas_udf("code binary, factor double")
    def coded(batch: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": [b""] * len(batch), "factor": 0.0})
        for _, rows in batch.groupby(batch.map(len)):
            codes, factors = encode(unit_vectors(rows))
            out.loc[rows.index, "code"] = [c.tobytes() for c in codes]
            out.loc[rows.index, "factor"] = factors
        return out

    distinct = vectors.groupBy("label", "vector").agg(F.min("vec_id").alias("lowest"), F.count("*").alias("copies"))
    return checkpointed(distinct.withColumn("coded", coded("vector")).select(
        "label", "vector", "lowest", "copies", F.size("vector").alias("size"), "coded.*")).withColumn(
        "item", F.monotonically_increasing_id())


def linked_vectors(items: DataFrame, similar: float = SIMILAR, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links of distinct vectors, found by comparing the tiles of each label pair by pair: (item, root, links).

    An item has a row for each pair of tiles that holds a link of it.  ``root`` stands for its component there, so a group
    of near copies gives no more rows than it has members, however many links join them.
    """
    sizes = items.groupBy("label", "size").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    dealt = (items.join(bounded_broadcast(sizes, BROADCAST_LABELS), ["label", "size"])
             .withColumn("tile", F.pmod(F.xxhash64("item"), F.col("tiles")).cast("int")).withColumn("other", F.explode(every))
             .select("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile",
                     "item", "vector", "code", "factor", "copies"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["tile"] == rows["low"]
        x = Side.of(rows[first]) if first.any() else None
        if x is None or not first.all() and rows["low"].iloc[0] == rows["high"].iloc[0]:
            return pd.DataFrame({"item": [], "root": [], "links": []}, dtype="int64")
        found, label = links(x, x if first.all() else Side.of(rows[~first]), similar)
        names = np.concatenate([rows["item"][first], rows["item"][~first]])
        linked = found > 0
        return pd.DataFrame({"item": names[linked], "root": names[label[linked]], "links": found[linked]})

    return dealt.groupBy("label", "size", "low", "high").applyInPandas(compare, "item long, root long, links long")


def embedding_groups(vectors: DataFrame, similar: float = SIMILAR, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Near duplicates among vectors of one label: (vec_id, n_links, component_id, kept), one row per input row.

    ``vectors`` has (vec_id, label, embedding); other columns are ignored.  Two vectors are linked if their labels and lengths
    are equal and their cosine is ``similar`` or more.  Equal vectors are compared once and counted as often as they occur.
    ``component_id`` is the smallest vec_id that links lead to, and the row with this ID is kept.  A row whose label
    is null, or whose vector is null, empty, zero or not finite throughout, has no links.  An empty table stays empty.
    """
    vector = F.col("embedding")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, vector).alias("vector"))
    items = coded_vectors(rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()))
    found = checkpointed(linked_vectors(items, similar, tile_rows))
    counts = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("item", "root")).withColumnRenamed("node", "item")
    grouped = items.select("item", "label", "vector", "lowest", "copies").join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
    lowest = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = grouped.join(lowest, "root").join(counts, "item", "left").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector of ``embeddings``."""
    return embedding_groups(read_corpus(spark, folder, "embeddings", "vec_id", "label", "embedding"))
