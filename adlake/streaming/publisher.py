"""Streaming metric delivery: publish each delivery batch once and answer its records in input order.

A delivery batch arrives whole, under its ``batch_id``.  Keyed state remembers the batches that were passed on, so one that is
sent again later is neither published nor answered twice.  What a micro-batch writes goes to folders named by the query and the
micro-batch and is overwritten when Spark repeats it after a failure; state and progress are kept in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlake.operators.metrics import decode_records, delivery_results
from adlake.session import cut_lineage, shuffle_partitions, stream_id

RECORD = "batch_id long, pos int, record_id string, data string"
POINT = ("namespace", "name", "at", "value")


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream, without those of delivery batches that an earlier micro-batch held.

    The state is one flag for each batch ID and is kept for good.  (With a processing-time limit, Spark would never end
    a run over the available data.)
    """
    def once(_: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            yield from parts
        state.update((True,))

    columns = [part.split()[0] for part in RECORD.split(", ")]
    return records.select(columns).groupBy("batch_id").applyInPandasWithState(
        once, RECORD, "delivered boolean", "append", GroupStateTimeout.NoTimeout)


def batch_answers(answered: DataFrame) -> DataFrame:
    """One row per delivery batch: (batch_id, published, answers), the answers in input order.

    A batch holds a bounded number of records, so its answers fit one row.
    """
    in_order = F.array_sort(F.collect_list(F.struct("pos", "record_id", "result")))
    return answered.groupBy("batch_id").agg(F.count_if(~F.col("dropped")).alias("published"), in_order.alias("records")).select(
        "batch_id", "published", F.transform("records", lambda r: F.struct(r["record_id"].alias("record_id"), r["result"].alias("result"))).alias("answers"))


def publish_batch(outcomes: DataFrame, store: str, answers: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that publishes the deliveries of a micro-batch and writes their answers."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        decoded, part = cut_lineage(decode_records(batch)), f"{stream_id(batch.sparkSession)}-{batch_id}"
        (decoded.where("well_formed").repartition("batch_id").sortWithinPartitions("batch_id", "pos").select("batch_id", *POINT)
         .write.mode("overwrite").parquet(f"{store}/delivery={part}"))
        batch_answers(delivery_results(decoded, outcomes)).write.mode("overwrite").parquet(f"{answers}/delivery={part}")

    return publish


def start_publisher(
    records: DataFrame, outcomes: DataFrame, store: str, answers: str, checkpoint: str, *,
    available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Start delivering a stream of metric records (batch_id, pos, record_id, data); ``outcomes`` is the sink's result table."""
    writer = first_deliveries(records).writeStream.foreachBatch(publish_batch(outcomes, store, answers)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    with shuffle_partitions(records.sparkSession, state_partitions):
        return writer.start()


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    """All answered delivery batches: (batch_id, published, answers)."""
    return spark.read.parquet(answers).select("batch_id", "published", "answers")
