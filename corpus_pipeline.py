"""From raw documents to training tokens: drop toxic texts and near copies, mask secrets, mix, encode.

Each stage takes (spark, docs, folder of tables) and returns its whole result; ``run`` writes every
stage's result under the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.llm import bpe, mixing, secrets, simhash, toxicity
from adlake.llm.frames import read_corpus
from adlake.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.without_toxic(docs, read_corpus(spark, folder, "labels", "doc_id", "toxic"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their credentials masked."""
    return secrets.without_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out until the domains have their target shares."""
    labels = read_corpus(spark, folder, "labels", "doc_id", "quality")
    return mixing.mixed(docs, mixing.language_or_junk(docs, labels))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the SHA-256 of the bytes they decode to: (doc_id, ids, decoded_sha256)."""
    return bpe.encoded_with_digests(docs, bpe.multilingual_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table under ``folder``."""
    docs, out = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
