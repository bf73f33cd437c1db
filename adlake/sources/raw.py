"""Raw storage: gzip JSON lines, one folder per arrival hour.

Each event is one JSON line with its fields as text.  Folders are the
arrival hour in UTC, as four levels ``partition_0`` .. ``partition_3``
(year, month, day, hour, zero-padded text), written with ``partitionBy`` so
that batch readers, streaming readers and the catalog all discover them.
Gzip files cannot be split, so each file is bounded by a record count.

Landing rebalances rows by hour folder first (Spark's ``REBALANCE`` hint):
adaptive execution sizes the write tasks to the advisory partition size,
splits a crowded hour over several tasks and merges quiet ones, so each
task writes few, reasonably sized files.  IDs travel packed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adlake.functions.ids import packed, unpacked
from adlake.schemas import RAW_EVENT, RAW_PARTITIONS

log = logging.getLogger(__name__)

MAX_RECORDS_PER_FILE = 500_000
# Instants written into raw lines keep microseconds and an explicit offset.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LEVELS = {"partition_0": (1, 4), "partition_1": (6, 2), "partition_2": (9, 2), "partition_3": (12, 2)}


def arrival_folders(arrived_at: str = "arrived_at") -> list:
    """The four folder levels of an arrival instant, as zero-padded UTC texts."""
    hour = F.date_format(arrived_at, "yyyy-MM-dd-HH")
    return [F.substring(hour, *place).alias(p) for p, place in _LEVELS.items()]


def folder_day() -> Column:
    """The UTC arrival day that a raw row's folder levels name; null when they name none."""
    return F.concat("partition_0", F.lit("-"), "partition_1", F.lit("-"), "partition_2").try_cast("date")


def write_raw(
    events: DataFrame,
    root: str,
    fields: list[str],
    *,
    extra: list[str] | None = None,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Append ``events`` (with ``arrived_at``) as gzip JSON lines under arrival-hour folders.

    ``fields`` are written as text; ``extra`` columns (such as a capture
    request and position) are written alongside them.
    """
    ids, further = [f for f in fields if f.endswith("_id")], extra or []
    texts = {f: F.col(f).cast("string") for f in fields}
    (
        events.select(*[(packed(t) if f in ids else t).alias(f) for f, t in texts.items()], *further,
                      F.date_trunc("hour", "arrived_at").alias("_hour"))
        .hint("rebalance", "_hour")
        .select(*[unpacked(f).alias(f) if f in ids else F.col(f) for f in fields], *further, *arrival_folders("_hour"))
        .write.mode("append")
        .partitionBy(*RAW_PARTITIONS)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("timestampFormat", TIME_FORMAT)
        .json(root)
    )


def read_raw(spark: SparkSession, root: str, kind: str, *, extra: StructType | None = None) -> DataFrame:
    """Landed raw rows of ``kind``: fields as text, any ``extra`` columns, and the four folder levels as text."""
    fields = list(RAW_EVENT[kind].fields) + (list(extra.fields) if extra is not None else [])
    fields += [StructField(p, StringType(), True) for p in RAW_PARTITIONS]
    return spark.read.schema(StructType(fields)).option("timestampFormat", TIME_FORMAT).json(root)


def read_bare_hour_folders(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Raw rows landed by another deliverer under bare ``yyyy/MM/dd/HH`` folders.

    The folder levels are taken from each file's path.
    """
    path = F.col("_metadata.file_path")
    pattern = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]+$"
    df = spark.read.schema(RAW_EVENT[kind]).option("recursiveFileLookup", "true").json(root)
    return df.select(
        *RAW_EVENT[kind].fieldNames(),
        *[F.regexp_extract(path, pattern, i + 1).alias(p) for i, p in enumerate(RAW_PARTITIONS)],
    )


def infer_raw_schema(
    spark: SparkSession, root: str, known: StructType | None = None, *, sampling_ratio: float = 1.0
) -> StructType:
    """The raw table's columns: inferred from the files and merged into ``known``.

    Every column is text.  New columns are added after the known ones;
    known columns that no file holds any more are kept and only logged.
    Inference reads every line by default; a ``sampling_ratio`` below 1
    reads a sample, which may miss a rare new field until a later crawl.
    """
    inferred = spark.read.option("samplingRatio", sampling_ratio).json(root).schema
    seen = [f.name for f in inferred.fields if f.name not in RAW_PARTITIONS]
    known_names = [f.name for f in (known.fields if known else []) if f.name not in RAW_PARTITIONS]
    for gone in [n for n in known_names if n not in seen]:
        log.warning("raw column %s no longer appears in %s; kept in the table schema", gone, root)
    names = known_names + [n for n in seen if n not in known_names]
    return StructType([StructField(n, StringType(), True) for n in names])
