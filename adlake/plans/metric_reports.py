"""Reports over the metric store, delivered metric records and raw arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.operators import metrics as m
from adlake.operators.alarms import points_of, threshold_alarms
from adlake.plans.inputs import raw_rows
from adlake.session import use_utc
from adlake.sources.tables import read_table


def _points(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "metric_points")


def live_clickthrough(spark: SparkSession, tables: str) -> DataFrame:
    """Clickthrough rate per minute from the stored live impression and click series."""
    return m.realtime_ctr(_points(spark, tables))


def dashboard_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, errors, records, bytes, invocations and throttles per series and minute."""
    return m.metric_rollup(_points(spark, tables), m.SUM_SERIES, "sum", 60)


def dashboard_means(spark: SparkSession, tables: str) -> DataFrame:
    """Stream-job success and delivery-stream series averaged per series and minute."""
    return m.metric_rollup(_points(spark, tables), m.AVG_SERIES, "avg", 60)


def dashboard_maxima(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery freshness, stream lag and function concurrency maxima per series and minute."""
    return m.metric_rollup(_points(spark, tables), m.MAX_SERIES, "max", 60)


def lake_size_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily maximum of lake storage size per bucket and storage type."""
    return m.metric_rollup(_points(spark, tables), m.MAX_DAILY_SERIES, "max", 86_400)


def latency_p95(spark: SparkSession, tables: str) -> DataFrame:
    """Exact interpolated 95th-percentile latency and duration per series and minute."""
    return m.metric_rollup(_points(spark, tables), m.P95_SERIES, "p95", 60)


def latency_p95_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 95th-percentile latency and duration per series and minute, with a bounded sketch."""
    return m.metric_rollup(_points(spark, tables), m.P95_SERIES, "p95_approx", 60)


def decoded_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed delivered metric records decoded into metric points."""
    use_utc(spark)
    return m.decode_metrics(read_table(spark, tables, "metric_records"))


def delivery_ingest_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per-minute delivery-stream metrics derived from raw arrivals of both kinds."""
    return m.ingest_metrics({k: raw_rows(spark, tables, k) for k in ("impressions", "clicks")})


def stored_metric_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """The ingest alarm rules evaluated over the metric store."""
    return threshold_alarms(points_of(_points(spark, tables)), read_table(spark, tables, "alarm_rules"))


def raw_ingest_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """The ingest alarm rules evaluated over metrics derived from raw arrivals."""
    return threshold_alarms(delivery_ingest_metrics(spark, tables), read_table(spark, tables, "alarm_rules"))
