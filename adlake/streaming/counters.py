"""Live counters: events per one-minute window of arrival time, delivered to the metric store.

Each counter is a windowed count over ``arrived_at`` in append mode, so a
minute is delivered once, when the stream has moved past it by the allowed
lateness.  Delivery goes through ``foreachBatch``: every micro-batch overwrites
its own folder ``source=<name>/query=<id>/batch=<id>`` of the metric store, so a
batch replayed after a failure replaces what it wrote.  A counter started anew
from an empty checkpoint writes beside earlier deliveries; of a minute that was
delivered more than once the store's readers see the latest value.  Both counters deliver into the same store, and
the clickthrough rate is divided when the store is read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from adlake.operators.metrics import LIVE_NAMESPACE, realtime_ctr
from adlake.schemas import EVENT_FIELDS, METRIC
from adlake.session import ANY_AGE, shuffle_partitions, stream_id

#: How far behind the latest event one may arrive and still be counted.
LATENESS = "10 minutes"
COUNTER_NAMES = {"impressions": "Impressions", "clicks": "Clicks"}


def read_event_stream(
    spark: SparkSession, path: str, kind: str, *, fmt: str = "json", max_files_per_trigger: int = 1_000
) -> DataFrame:
    """A stream of raw events of ``kind`` with typed text fields and an arrival time.

    ``arrived_at`` comes from the source when it carries one; otherwise the
    time the micro-batch reads the row stands in for it.
    """
    fields = [StructField(f, StringType()) for f in EVENT_FIELDS[kind]]
    extra = [StructField("arrived_at", TimestampType()), StructField("heartbeat", BooleanType())]
    stream = (
        spark.readStream.schema(StructType(fields + extra))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .format(fmt)
        .load(path)
    )
    return stream.withColumn("arrived_at", F.coalesce(F.col("arrived_at"), F.current_timestamp()))


def union_metrics(*streams: DataFrame) -> DataFrame:
    """Several metric streams as one: a ``UNION ALL`` by column name."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def with_heartbeat(events: DataFrame) -> DataFrame:
    """``events`` with a ``heartbeat`` flag (false when the stream has none)."""
    if "heartbeat" in events.columns:
        return events.withColumn("heartbeat", F.coalesce(F.col("heartbeat"), F.lit(False)))
    return events.withColumn("heartbeat", F.lit(False))


def minute_counts(events: DataFrame, name: str, time_col: str = "arrived_at", lateness: str = LATENESS) -> DataFrame:
    """Metric rows ``(namespace, name, at, value)``: events per closed minute of ``time_col``.

    Every non-heartbeat row counts, whatever its other fields hold, if it comes at most ``lateness`` behind the
    latest one of earlier micro-batches.
    """
    counted = (
        with_heartbeat(events)
        .withWatermark(time_col, lateness)
        .groupBy(F.window(time_col, "60 seconds").alias("w"))
        .agg(F.count_if(~F.col("heartbeat")).alias("n"))
    )
    return counted.where(F.col("n") > 0).select(
        F.lit(LIVE_NAMESPACE).alias("namespace"),
        F.lit(name).alias("name"),
        F.col("w.start").alias("at"),
        F.col("n").cast("double").alias("value"),
    )


def deliver_to_store(store: str, source: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch to its own folder of the metric store."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        folder = f"{store}/source={source}/query={stream_id(batch.sparkSession)}/batch={batch_id}"
        batch.withColumn("delivered_at", F.current_timestamp()).write.mode("overwrite").parquet(folder)

    return deliver


def start_counter(
    events: DataFrame,
    kind: str,
    store: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    state_partitions: int | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Start the live counter of ``kind`` over a stream of events.

    ``state_partitions`` sets the number of state partitions on the first
    start (the session's shuffle partitions otherwise).
    """
    writer = (
        minute_counts(events, COUNTER_NAMES[kind], lateness=lateness)
        .writeStream.outputMode("append")
        .foreachBatch(deliver_to_store(store, kind))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    with shuffle_partitions(events.sparkSession, state_partitions):
        return writer.start()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Metric points delivered to the store: the latest value of each series and minute."""
    schema = StructType([*METRIC.fields, StructField("delivered_at", TimestampType())])
    points = spark.read.schema(schema).parquet(store)
    return points.groupBy("namespace", "name", "at").agg(F.max_by("value", "delivered_at").alias("value"))


def live_ctr(spark: SparkSession, store: str) -> DataFrame:
    """Per-minute impressions, clicks and their ratio, divided at read time."""
    return realtime_ctr(read_store(spark, store).withColumn("dimensions", F.lit(None)))
