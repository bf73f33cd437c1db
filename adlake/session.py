"""Session conventions shared by every job.

All times are UTC.  Jobs that write data put their working folders under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that an executor loss or a driver restart
finds every committed file again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: File age up to which a stream still picks up a new file: backfills and copies may keep old file times.
ANY_AGE = "36500d"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; day and minute boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/adlake/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one computed input feeds several writes or counts: the plan
    runs once, and a lost executor re-reads the written files instead of
    recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/adlake/materialized/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The count is one small job.  Beyond the bound the frame is returned as is,
    and the planner falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stream_id(spark: SparkSession) -> str:
    """ID of the streaming query whose micro-batch is being written; a new checkpoint gives a new ID."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle partitions while starting a query, then restore the setting.

    A stateful stream fixes its number of state partitions when it first
    starts; later restarts take it from the checkpoint.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
