"""Streaming capture: posted bodies in, accepted events landed in raw storage continuously.

The same per-body checks as the batch capture job run on each micro-batch.
Each kind lands through its own file sink (gzip JSON lines by arrival hour)
with its own checkpoint; the sinks' commit logs make landing exactly-once
across micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.operators import capture
from adlake.plans.capture_jobs import LANDED_EXTRA
from adlake.schemas import EVENT_FIELDS, KINDS, RAW_PARTITIONS
from adlake.session import ANY_AGE, run_folder, use_utc
from adlake.sources.raw import MAX_RECORDS_PER_FILE, TIME_FORMAT, arrival_folders, read_raw
from adlake.sources.tables import read_table


def start_capture(
    requests: DataFrame, raw_root: str, checkpoint_root: str, *, flush_seconds: int | None = None
) -> list[StreamingQuery]:
    """Start one landing query per kind over a stream of posted requests.

    By default each query lands what is available and stops; with
    ``flush_seconds`` it keeps running and lands a batch every so often
    (900 seconds buffers like a delivery stream), files bounded by record count.
    """
    checked = capture.checked_events(requests)
    queries = []
    for kind in KINDS:
        accepted = capture.accepted_events(checked, kind)
        cols = [F.col(f) for f in EVENT_FIELDS[kind]] + [F.col(c) for c in LANDED_EXTRA.fieldNames()]
        queries.append(
            accepted.select(*cols, *arrival_folders())
            .writeStream.format("json")
            .partitionBy(*RAW_PARTITIONS)
            .option("compression", "gzip")
            .option("timestampFormat", TIME_FORMAT)
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("checkpointLocation", f"{checkpoint_root}/{kind}")
            .trigger(**({"processingTime": f"{flush_seconds} seconds"} if flush_seconds else {"availableNow": True}))
            .start(f"{raw_root}/{kind}")
        )
    return queries


def landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Events landed by the streaming capture, both kinds, with ``kind``."""
    parts = []
    for kind in KINDS:
        raw = read_raw(spark, f"{raw_root}/{kind}", kind, extra=LANDED_EXTRA)
        click_id = F.col("click_id") if "click_id" in EVENT_FIELDS[kind] else F.lit(None).cast("string")
        parts.append(
            raw.select(
                F.lit(kind).alias("kind"), "request_id", "pos", "impression_id", click_id.alias("click_id"),
                "ad_id", "occurred_at", "arrived_at",
            )
        )
    return parts[0].unionByName(parts[1])


def streamed_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Read posted requests as a stream, land accepted events of both kinds, read them back."""
    use_utc(spark)
    run = run_folder(spark, "capture-stream")
    schema = read_table(spark, tables, "capture_requests").schema
    # The table may be a single file; a file source lists a folder or a glob, so name the
    # table with a glob that matches exactly its own name.
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .option("maxFileAge", ANY_AGE)
        .parquet(f"{tables.rstrip('/')}/{{capture_requests.parquet}}")
    )
    for q in start_capture(stream, f"{run}/raw", f"{run}/checkpoints"):
        q.awaitTermination()
    return landed(spark, f"{run}/raw")
