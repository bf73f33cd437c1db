"""Metric delivery: decode delivered records, publish well-formed metrics, answer every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.metrics import decode_metrics, decode_records, delivery_results
from adlake.session import cut_lineage, run_folder, use_utc
from adlake.sources.tables import read_table

POINT = ("namespace", "name", "at", "value")


def publish(records: DataFrame, outcomes: DataFrame, store: str) -> DataFrame:
    """Publish the well-formed records of ``records`` to the metric store and answer each record in input order.

    Each delivery batch is written by one task in one go, its metrics in order.  Malformed records are dropped yet
    acknowledged ``Ok``; the others take the sink's reported outcome, or the empty text when it reported none.
    """
    decoded = cut_lineage(decode_records(records))
    (decoded.where("well_formed").repartition("batch_id").sortWithinPartitions("batch_id", "pos").select("batch_id", *POINT)
     .write.mode("append").parquet(store))
    return delivery_results(decoded, outcomes).orderBy("batch_id", "pos")


def published_results(spark: SparkSession, tables: str) -> DataFrame:
    """Deliver every metric record, publishing decoded metrics, and return the per-record answers."""
    use_utc(spark)
    store = run_folder(spark, "publish-metrics") + "/metrics"
    return publish(read_table(spark, tables, "metric_records"), read_table(spark, tables, "publish_outcomes"), store)


def unpublished_metrics(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Metrics that no delivery got published, as their last well-formed delivery holds them.

    One row per ``record_id``: (record_id, deliveries, namespace, name, at, value).  Deliveries are tallied before the
    shuffle, so a metric that was sent again and again doesn't gather in one place.
    """
    ok = outcomes.where(F.col("result") == "Ok").select("batch_id", "record_id").distinct().withColumn("ok", F.lit(True))
    sent = decode_metrics(records).join(ok, ["batch_id", "record_id"], "left")
    last = F.max(F.struct("batch_id", "pos", *POINT)).alias("last")
    found = sent.groupBy("record_id").agg(F.count("*").alias("deliveries"), F.count("ok").alias("published"), last)
    return found.where("published = 0").select("record_id", "deliveries", *[f"last.{c}" for c in POINT])


def republish(records: DataFrame, outcomes: DataFrame, store: str) -> DataFrame:
    """Publish every metric that no delivery got published once more, and return all that were ever published this way.

    ``store`` keeps their record IDs, so a metric published by an earlier run is left out.
    """
    spark, lost = records.sparkSession, unpublished_metrics(records, outcomes)
    # Appending no rows creates the store, or leaves it as it is.
    spark.createDataFrame([], lost.schema).write.mode("append").parquet(store)
    before = spark.read.schema(lost.schema).parquet(store)
    cut_lineage(lost.join(before, "record_id", "left_anti")).write.mode("append").parquet(store)
    return spark.read.schema(lost.schema).parquet(store)


def republished_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Recover all metrics that failed to be published; the second run finds nothing left to do."""
    use_utc(spark)
    store = run_folder(spark, "republish-metrics") + "/metrics"
    records, outcomes = read_table(spark, tables, "metric_records"), read_table(spark, tables, "publish_outcomes")
    republish(records, outcomes, store)
    return republish(records, outcomes, store)
