"""Exact top-k search by inner product with a KD-tree over each shard of the vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, read_corpus

TOP = 20
#: Vectors in a shard, queries handled with it at once, and vectors in a leaf of its tree.
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 4_096, 256
#: Vectors that every query is held against first, to know a score that its k-th best reaches at least.
PROBES = 1_024


@dataclass(frozen=True)
class Tree:
    """The leaves of a KD-tree: rows in leaf order, where each leaf starts, and its tight bounding box."""
    order: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Split at the median of the widest side until every leaf is small."""
    leaves, open_cells = [], [np.arange(len(points))]
    while open_cells:
        rows = open_cells.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        side = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        split = np.argpartition(own[:, side], len(rows) // 2)
        open_cells += [rows[split[:len(rows) // 2]], rows[split[len(rows) // 2:]]]
    return Tree(np.concatenate(leaves), np.cumsum([0, *map(len, leaves)]),
                np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves]))


def search(tree: Tree, points: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best rows of ``points`` and their scores, best first; -1 where there are fewer.

    A box bounds the inner product of a query with anything inside.  Every query visits the leaves from the highest
    bound down and stops where the bound falls below its k-th best score so far or its ``floor``, a score that k vectors
    anywhere are known to reach.  Queries that visit the same leaf are multiplied with it together.  Equal scores go to
    the smaller row; ``own`` is the row that a query must not find, or -1.
    """
    n, rows = len(queries), len(points)
    bounds = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    none = -(1 << 62)
    best = np.full((n, k), none)  # score * rows - row, so that one number orders scores and then rows
    active = np.arange(n)
    for turn in range(bounds.shape[1]):
        reached = np.where(best[active, -1] == none, -np.inf, -(-best[active, -1] // rows))
        leaf = turns[active, turn]
        active = active[bounds[active, leaf] >= np.maximum(reached, floor[active])]
        leaf = turns[active, turn]
        for here in np.unique(leaf):
            asking = active[leaf == here]
            members = tree.order[tree.starts[here]:tree.starts[here + 1]]
            scores = (queries[asking] @ points[members].T).astype(np.int64) * rows - members
            scores[own[asking][:, None] == members] = none
            best[asking] = -np.sort(-np.concatenate([best[asking], scores], axis=1), axis=1)[:, :k] if k >= len(members) else \
                -np.sort(-np.concatenate([best[asking], -np.partition(-scores, k - 1, axis=1)[:, :k]], axis=1), axis=1)[:, :k]
        if not len(active):
            break
    score = -(-best // rows)
    return np.where(best == none, -1, score * rows - best), score


def usable(vectors: DataFrame, scale: float) -> DataFrame:
    """Vectors as whole numbers floor(scale * x): (row, vec_id, size, vector).

    Vectors that are null or hold a null, NaN or infinite component take no part, and neither do rows without a vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return checkpointed(good.select("vec_id", F.size("embedding").alias("size"), whole.alias("vector"))).withColumn(
        "row", F.monotonically_increasing_id())


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: float = 64.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query row: (query_id, rank, vec_id, score).

    Queries are the rows of ``vectors`` (vec_id, embedding) that fit ``is_query``; a query is compared with every row of
    its own length but itself.  Ties go to the smaller vec_id.  Products are exact as long as they stay below 2**53 divided by
    the rows of a shard.  Vectors are dealt into shards and queries into blocks; one task searches one shard for one
    block, so nothing is ever held whole in one place.
    """
    points = usable(vectors, scale)
    spark, n = points.sparkSession, points.count()
    shards = max(1, -(-n // shard_rows))
    queries = points.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    probes = np.array([r["vector"] for r in points.orderBy(F.xxhash64("vec_id", "row")).limit(PROBES).select("vector").toLocalIterator()], dtype=object)

    @F.pandas_udf("double")
    def floor_score(asked: pd.Series) -> pd.Series:
        """The score that k probes reach besides the query itself, which may be among them."""
        out = []
        for q in asked:
            same = [p for p in probes if len(p) == len(q)]
            scores = np.array(same, dtype=float).reshape(-1, len(q)) @ np.asarray(q, dtype=float)
            out.append(np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf)
        return pd.Series(out)

    pair = "shard int, block int, row long, vec_id long, size int, vector array<double>, floor double"
    deal = lambda of, parts: F.pmod(F.xxhash64(F.lit(of), "row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = points.withColumn("shard", deal("shard", shards)).withColumn("block", every(blocks)).withColumn("floor", F.lit(None).cast("double"))
    right = queries.withColumn("floor", floor_score("vector")).withColumn("block", deal("block", blocks)).withColumn("shard", every(shards))
    names = [part.split()[0] for part in pair.split(", ")]

    def match(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if members.empty or asked.empty:
            return pd.DataFrame(columns=["query", "query_id", "vec_id", "score"]).astype("int64")
        members = members.sort_values(["vec_id", "row"])
        values, ids = np.stack(members["vector"]), members["vec_id"].to_numpy()
        place = {row: i for i, row in enumerate(members["row"])}
        own = np.array([place.get(row, -1) for row in asked["row"]])
        found, scores = search(build(values), values, np.stack(asked["vector"]), own, asked["floor"].to_numpy(), k)
        at, rank = np.nonzero(found >= 0)
        return pd.DataFrame({"query": asked["row"].to_numpy()[at], "query_id": asked["vec_id"].to_numpy()[at],
                             "vec_id": ids[found[at, rank]], "score": scores[at, rank]})

    matches = left.select(names).groupBy("size", "shard", "block").cogroup(right.select(names).groupBy("size", "shard", "block")).applyInPandas(
        match, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 closest vectors of every twentieth one in ``embeddings``."""
    return top_matches(read_corpus(spark, folder, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
