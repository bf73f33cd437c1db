"""Near-duplicate documents by SimHash: exact comparison of all fingerprints, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.components import connected_components, merged_labels
from adlake.llm.frames import checkpointed, free_names, read_corpus, row_hash

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints compared at once; a chunk of the comparison holds this many squared at most.
BLOCK = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words are split at ASCII white space.  A text shorter than a
    shingle is one shingle; a text without words (or null) has fingerprint zero.  Repeated shingles count.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = (np.cumsum([len(p) + 1 for p in parts]) - 1).tolist()
    last = ends[words - 1:] or ends[-1:]
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip([0] + [e + 1 for e in ends], last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, its 64 bits held in a signed long."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, tile_rows: int = 16_384) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  They are dealt into tiles by population count;
    tile pairs whose counts differ by more than the radius can't hold a link and are never formed.  Each
    remaining pair of tiles is compared in full by one task, which returns a spanning forest of the links
    it finds: as many edges as fingerprints at most, however dense a group of near copies is.
    """
    value = prints.columns[0]
    prints = prints.select(F.col(value).alias("print"), F.bit_count(value).cast("int").alias("ones"))
    sizes = {r["ones"]: r["count"] for r in prints.groupBy("ones").count().collect()}  # 65 rows at most
    tile_rows = max(tile_rows, int(sum(sizes.values()) / 512))
    tiles = [(ones, part) for ones in sorted(sizes) for part in range(-(-sizes[ones] // tile_rows))]
    pairs = [(i, j) for i, x in enumerate(tiles) for j, y in enumerate(tiles) if i <= j and y[0] - x[0] <= distance]
    member = [(*tiles[i], k, 0) for k, (i, _) in enumerate(pairs)] + [(*tiles[j], k, 1) for k, (i, j) in enumerate(pairs) if i != j]
    spark = prints.sparkSession
    if not member:
        return spark.createDataFrame([], "a long, b long")
    of_tile = spark.createDataFrame(member, "ones int, part int, pair int, side int")
    parts = spark.createDataFrame([(ones, -(-n // tile_rows)) for ones, n in sizes.items()], "ones int, parts int")
    dealt = (prints.join(F.broadcast(parts), "ones")
             .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
             .join(F.broadcast(of_tile), ["ones", "part"]).select("pair", "side", "print"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, first = rows["print"].to_numpy().view(np.uint64), rows["side"].to_numpy() == 0
        left = values[first]
        found = spanning_links(left, left if first.all() else values[~first], distance)
        return pd.DataFrame({"a": found[0].view(np.int64), "b": found[1].view(np.int64)})

    return dealt.groupBy("pair").applyInPandas(compare, "a long, b long")


def spanning_links(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the edges that span the components formed by links between ``left`` and ``right``.

    Within the tiles, fingerprints are grouped by the population counts of their upper half and of both quarters of their
    lower half; pairs of groups whose counts differ by more than the radius in total can't hold a link and are skipped.
    """
    nodes, sides = np.unique(np.concatenate([left, right])), []
    for side in (left, right):
        ones = np.stack([np.bitwise_count(side >> np.uint64(shift) & np.uint64(mask)) for shift, mask in
                         ((32, 0xFFFFFFFF), (16, 0xFFFF), (0, 0xFFFF))], axis=1).astype(np.int16)
        order = np.lexsort(ones.T)
        side, ones = side[order], ones[order]
        new = np.flatnonzero(np.any(np.diff(ones, axis=0, prepend=-1), axis=1))
        cuts = np.unique(np.concatenate([new, np.arange(0, len(side), BLOCK), [len(side)]]))
        sides.append((side, np.searchsorted(nodes, side), ones[cuts[:-1]], cuts))
    (x, at_x, ones_x, cuts_x), (y, at_y, ones_y, cuts_y) = sides
    label, same = np.arange(len(nodes)), left is right
    for i, own in enumerate(ones_x):
        a, b = cuts_x[i:i + 2]
        near = np.flatnonzero(np.abs(ones_y - own).sum(axis=1) <= distance)
        if same:
            near = near[near >= i]
        if not len(near):
            continue
        sizes = cuts_y[near + 1] - cuts_y[near]
        others = np.arange(sizes.sum()) + np.repeat(cuts_y[near] - np.cumsum(sizes) + sizes, sizes)
        for start in range(0, len(others), BLOCK):
            part = others[start:start + BLOCK]
            hits = np.flatnonzero(np.bitwise_count(x[a:b, None] ^ y[part]) <= distance)
            if len(hits):
                label = merged_labels(label, at_x[a + hits // len(part)], at_y[part[hits % len(part)]])
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def similar_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of near-duplicate fingerprints, as (print, root), for those that have a partner."""
    links = linked_fingerprints(prints.distinct(), distance)
    return connected_components(links).select(F.col("node").alias("print"), "root")


def document_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links of ``distance`` bits or fewer lead to.  One row
    per input row, repeated rows and null doc_ids included; a group of null doc_ids only has a null
    component.  Other columns are ignored.  An empty table gives an empty result.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")))
    distinct = checkpointed(marked.groupBy("print").agg(F.min("doc_id").alias("lowest")))
    grouped = distinct.join(similar_groups(distinct.select("print"), distance), "print", "left")
    root = F.coalesce("root", "print")
    component = grouped.groupBy(root.alias("root")).agg(F.min("lowest").alias("component_id"))
    labelled = grouped.select("print", root.alias("root")).join(component, "root").select("print", "component_id")
    return marked.join(labelled, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id.

    Among rows that share this doc_id, the one with the smallest row hash stays, and of equal rows one.
    A null doc_id comes last.  All columns are kept as they are.
    """
    key, mark = free_names(docs, "row_key", "print")
    keyed = docs.withColumn(key, row_hash(docs))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", key)
    marked = checkpointed(keyed.select("doc_id", key, fingerprint_column(F.col("text"), words).alias(mark)))
    distinct = checkpointed(marked.groupBy(mark).agg(F.min(rank).alias("first")))
    groups = similar_groups(distinct.select(F.col(mark).alias("print")), distance).withColumnRenamed("print", mark)
    kept = (distinct.join(groups, mark, "left").groupBy(F.coalesce("root", mark).alias("root"))
            .agg(F.min("first").alias("first")).select(F.col(f"first.{key}").alias(key)))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the ``documents`` table."""
    return document_groups(read_corpus(spark, folder, "documents", "doc_id", "text"))
