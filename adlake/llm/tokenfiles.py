"""Token ids of a corpus in compact files: range-coded blocks that can be checked and read one by one.

A token file is a Parquet dataset, so Spark commits it as a whole and reads it from any store.  Each row is a chunk of
whole documents in order:

- ``shard``, ``first``: the shard (documents of ascending ID, shard after shard) and how many ids it holds before the chunk
- ``doc_ids``, ``sizes``: the documents and the number of ids of each, the end id included
- ``block_ids``: ids in each block; the last block is filled up with zeros
- ``blocks``, ``checks``: the range-coded blocks and the CRC-32 of each
- ``counts``, ``counts_check``: how often the chunk holds each id, compressed, which all its blocks are coded by, and the CRC-32
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm import rangecoder
from adlake.llm.frames import read_corpus
from adlake.llm.pieces import PieceCache, byte_level_ids
from adlake.session import run_folder

END_ID = 0
#: Ids gathered in a chunk before it is coded, and characters tokenized at once.
CHUNK_IDS, BATCH_CHARS = 4_000_000, 10_000_000
SCHEMA = ("shard int, first long, doc_ids array<long>, sizes array<long>, block_ids int, blocks array<binary>, checks array<long>, "
          "counts binary, counts_check long")

_caches: dict[str, PieceCache] = {}


def tokenizer_cache(path: str) -> PieceCache:
    """This worker's tokenizer for a byte-level BPE file; special tokens in a text are ordinary text."""
    if path not in _caches:
        _caches[path] = PieceCache(functools.partial(byte_level_ids, path))
    return _caches[path]


def coded(ids: np.ndarray) -> tuple[int, bytes, list[bytes]]:
    """Ids per block, the counts of single ids, and the coded blocks: long ones compress better, but enough must run side by side."""
    length = min(rangecoder.LONGEST, max(64, len(ids) // 4096))
    rows = np.zeros((-(-len(ids) // length), length), dtype=np.int32)
    rows.reshape(-1)[:len(ids)] = ids
    counts = rangecoder.short_counts(rows)
    return length, zlib.compress(counts), rangecoder.encode(rows, rangecoder.shares(counts))


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Tokenize every text and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer_file`` lies on the driver; Spark ships it to the executors.  Each document ends with id 0; null texts have
    no other id.  Null doc_ids come first, and rows of one doc_id are ordered by a hash of their text.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, shard, first = tokenizer_cache(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        doc_ids, sizes, parts, held = [], [], [], 0

        def chunk() -> pd.DataFrame:
            length, counts, blocks = coded(np.concatenate(parts))
            return pd.DataFrame({"shard": [shard], "first": [first], "doc_ids": [doc_ids], "sizes": [sizes], "block_ids": [length],
                                 "blocks": [blocks], "checks": [[zlib.crc32(b) for b in blocks]],
                                 "counts": [counts], "counts_check": [zlib.crc32(counts)]})

        for rows in batches:
            texts = rows["text"].fillna("")
            for _, part in texts.groupby(texts.str.len().cumsum() // BATCH_CHARS):
                ids, counts = cache.encode(part.tolist())
                parts.append(np.insert(ids, np.cumsum(counts), END_ID))
                sizes += (counts + 1).tolist()
                doc_ids += [None if pd.isna(i) else int(i) for i in rows["doc_id"].loc[part.index]]
                held += len(parts[-1])
                if held >= CHUNK_IDS:
                    yield chunk()
                    first += held
                    doc_ids, sizes, parts, held = [], [], [], 0
        if doc_ids:
            yield chunk()

    (docs.select("doc_id", "text").repartitionByRange(F.asc_nulls_first("doc_id"))
     .sortWithinPartitions(F.asc_nulls_first("doc_id"), F.xxhash64("text")).mapInPandas(run, SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers.  A block that
    doesn't match its checksum ends the job with an error.
    """
    chunks = spark.read.schema(SCHEMA).parquet(path)
    total = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")
    starts, before = {}, 0
    for row in chunks.groupBy("shard").agg(total).orderBy("shard").collect():  # one row for each shard
        starts[row["shard"]], before = before, before + row["n"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                broken = [i for i, (b, c) in enumerate(zip(row.blocks, row.checks)) if zlib.crc32(b) != c]
                if broken:
                    raise ValueError(f"shard {row.shard}, ids from {row.first}: blocks {broken} are damaged")
                if zlib.crc32(row.counts) != row.counts_check:
                    raise ValueError(f"shard {row.shard}, ids from {row.first}: counts are damaged")
                starts_of_ids = rangecoder.shares(zlib.decompress(row.counts))
                ids = rangecoder.decode(list(row.blocks), row.block_ids, starts_of_ids).astype("<u4").reshape(-1)
                ends = np.cumsum(row.sizes)
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": starts[row.shard] + row.first + ends - row.sizes,
                                    "n_tokens": row.sizes, "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, row.sizes)]})

    return chunks.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")


def english_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all ``documents`` and describe each document from what the files give back."""
    path = run_folder(spark, "tokens")
    write_tokens(read_corpus(spark, folder, "documents", "doc_id", "text"), english_tokenizer(), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
