"""Metric points: decoding deliveries, dashboard rollups, clickthrough rate, ingest metrics.

A metric series is ``(namespace, name, dimensions)``; ``dimensions`` is an
ordered list of ``(name, value)`` pairs compared as a whole, and a null list
equals only null.  Rollups aggregate each series per fixed period aligned to
the epoch (the UTC minute, or the UTC day for 86,400 s).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.capture_json import with_json_object
from adlake.functions.selection import rows_where
from adlake.functions.ids import utf8_length
from adlake.functions.times import lake_time, metric_time, minute_start, period_start

LIVE_NAMESPACE = "Warehouse/Advertising"
INGEST_NAMESPACE = "Ingest/Delivery"
# Delivery stream that carries each event kind.
DELIVERY_STREAMS = {"impressions": "adcap-impressions-ds", "clicks": "adcap-clicks-ds"}

# Series each dashboard rollup charts, by statistic.
SUM_SERIES = (
    "Count", "4XXError", "5XXError", "Invocations", "Errors", "Throttles",
    "IncomingRecords", "IncomingBytes", "PutRecordBatch.Requests",
)
AVG_SERIES = ("Success", "IncomingRecords", "IncomingBytes", "PutRecordBatch.Requests")
MAX_SERIES = ("DataFreshness", "MillisBehindLatest", "ConcurrentExecutions")
MAX_DAILY_SERIES = ("BucketSizeBytes",)
P95_SERIES = ("Latency", "Duration")

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def decode_records(records: DataFrame) -> DataFrame:
    """Delivered records with decoded fields and a ``well_formed`` flag.

    ``data`` must be one JSON object; ``namespace`` and ``name``, when present,
    are strings, ``value`` a number and ``at`` a readable metric time.  JSON
    null counts as absent; other keys are ignored.
    """
    def field(k: str) -> Column:
        v = F.try_element_at(F.col("_obj"), F.lit(k))
        return F.when(v.isNotNull() & ~F.is_variant_null(v), v)

    dec = with_json_object(records, "data", "_obj").select(
        "*",
        field("namespace").alias("_ns"),
        field("name").alias("_nm"),
        field("at").alias("_at"),
        field("value").alias("_val"),
    )
    at_text = F.try_variant_get(F.col("_at"), "$", "string")
    well_formed = (
        F.col("_obj").isNotNull()
        & (F.col("_ns").isNull() | _is_string(F.col("_ns")))
        & (F.col("_nm").isNull() | _is_string(F.col("_nm")))
        & (F.col("_val").isNull() | _is_number(F.col("_val")))
        & (F.col("_at").isNull() | (_is_string(F.col("_at")) & metric_time(at_text).isNotNull()))
    )
    return dec.select(
        *[c for c in records.columns],
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        F.try_variant_get(F.col("_ns"), "$", "string").alias("namespace"),
        F.try_variant_get(F.col("_nm"), "$", "string").alias("name"),
        metric_time(F.try_variant_get(F.col("_at"), "$", "string")).alias("at"),
        F.try_variant_get(F.col("_val"), "$", "double").alias("value"),
    )


def decode_metrics(records: DataFrame) -> DataFrame:
    """Well-formed delivered records as metric points; malformed ones are dropped."""
    point = F.struct("batch_id", "pos", "record_id", "namespace", "name", "at", "value")
    return decode_records(records).select(F.inline(rows_where(F.col("well_formed"), point)))


def delivery_results(decoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The answer to every delivered record: ``dropped`` and ``result``.

    A malformed record is dropped yet acknowledged as ``Ok``.  Any other takes
    the sink's reported result for its ``(batch_id, record_id)``, or the empty
    text when the sink reported none.
    """
    out = outcomes.select("batch_id", "record_id", F.col("result").alias("_result"))
    joined = decoded.select("batch_id", "pos", "record_id", "well_formed").join(
        out, ["batch_id", "record_id"], "left"
    )
    return joined.select(
        "batch_id",
        "pos",
        "record_id",
        (~F.col("well_formed")).alias("dropped"),
        F.when(~F.col("well_formed"), F.lit("Ok")).otherwise(F.coalesce(F.col("_result"), F.lit(""))).alias("result"),
    )


_STATS = {
    "sum": lambda c: F.sum(c),
    "avg": lambda c: F.avg(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "count": lambda c: F.count(c).cast("double"),
}

# Rank error of the sketch that brackets an exact percentile is 1 / EXACT_ACCURACY of the group.
EXACT_ACCURACY = 100_000


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, *, accuracy: int = EXACT_ACCURACY
) -> DataFrame:
    """Exact percentile ``q`` of ``value`` per group, linearly interpolated, in bounded memory.

    With the n values sorted as v0..v(n-1) and h = q (n - 1), the result is
    v(floor h) + (h - floor h) (v(ceil h) - v(floor h)).  A group of up to
    ``2 * accuracy`` values is gathered whole.  For a larger group a sketch
    (rank error n / accuracy) gives two values whose ranks bracket the target
    ranks; values below the lower one are only counted and just the distinct
    values between the two, with their counts, are gathered and sorted (about
    6 n / accuracy at most, however often a value repeats).
    """
    margin = 3.0 / accuracy
    whole = 2 * accuracy
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [max(0.0, q - margin), min(1.0, q + margin)], accuracy).alias("_b"),
    )
    stats = stats.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        "_n",
        F.when(F.col("_n") > whole, F.col("_b")[0]).alias("_lo"),
        F.when(F.col("_n") > whole, F.col("_b")[1]).alias("_hi"),
    )
    tallied = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times"))
    cond = None
    for k in keys:
        c = tallied[k].eqNullSafe(stats[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = tallied.join(stats, cond)
    inside = F.col("_lo").isNull() | F.col(value).between(F.col("_lo"), F.col("_hi"))
    gathered = joined.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.sum(F.when(F.col("_lo").isNotNull() & (F.col(value) < F.col("_lo")), F.col("_times")).otherwise(0)).alias("_below"),
        F.array_sort(F.collect_list(F.when(inside, F.struct(F.col(value).alias("v"), F.col("_times").alias("n"))))).alias("_vals"),
    )
    h = F.lit(q) * (F.col("_n") - 1)

    def at_rank(rank: Column) -> Column:
        start = F.struct(F.col("_below").alias("upto"), F.lit(None).cast(df.schema[value].dataType).alias("v"))
        step = lambda acc, x: F.struct((acc["upto"] + x["n"]).alias("upto"), F.when(acc["upto"] <= rank, x["v"]).otherwise(acc["v"]).alias("v"))
        return F.aggregate("_vals", start, step)["v"]

    v_lo, v_hi = at_rank(F.floor(h)), at_rank(F.ceil(h))
    return gathered.select(*keys, (v_lo + (h - F.floor(h)) * (v_hi - v_lo)).alias(value))


def metric_rollup(
    points: DataFrame,
    names: Sequence[str],
    stat: str,
    period_seconds: int = 60,
    *,
    approx_accuracy: int = 10_000,
) -> DataFrame:
    """One value per series and period for the series named ``names``.

    ``stat`` is ``sum``, ``avg``, ``max``, ``min``, ``count``, ``p95`` (exact,
    see ``exact_percentile``) or ``p95_approx``.  The approximate percentile
    keeps a bounded sketch per group (rank error about ``1 / approx_accuracy``
    of the group's size) and needs a single aggregation.
    """
    keys = ["namespace", "name", "dimensions", "period_start"]
    selected = points.where(F.col("name").isin(*names)).withColumn("period_start", period_start("at", period_seconds))
    if stat == "p95":
        exact = exact_percentile(selected.select(*keys, "value"), keys, "value", 0.95)
        return exact.select(*keys, F.col("value").cast("double").alias("value"))
    if stat == "p95_approx":
        agg = F.percentile_approx("value", 0.95, approx_accuracy)
    else:
        agg = _STATS[stat](F.col("value"))
    return selected.groupBy(*keys).agg(agg.cast("double").alias("value"))


def realtime_ctr(points: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Clickthrough rate per period across all ads from the live counter series.

    Each series is summed per period (null when the period has none of it);
    ``ctr = clicks / impressions``, null when either is missing or impressions
    is zero, and not clamped.
    """
    live = points.where((F.col("namespace") == LIVE_NAMESPACE) & F.col("name").isin("Impressions", "Clicks"))
    per = live.groupBy(period_start("at", period_seconds).alias("at")).agg(
        F.sum(F.when(F.col("name") == "Impressions", F.col("value"))).alias("impressions"),
        F.sum(F.when(F.col("name") == "Clicks", F.col("value"))).alias("clicks"),
    )
    return per.withColumn("ctr", F.try_divide(F.col("clicks"), F.col("impressions")))


def ingest_metrics(raw_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Per delivery stream and arrival minute: records, bytes, batch requests, worst delay.

    Long form ``(namespace, name, dimensions, at, value)``.  Batch requests
    are distinct ``batch_id`` values, counted in two aggregation levels
    (per batch, then per minute) so each level combines map-side.
    ``DataFreshness`` is the largest ``arrived_at - occurred_at`` in seconds
    over rows whose time the lake can read; without such rows it is absent.
    """
    parts = []
    for kind, raw in raw_by_kind.items():
        ids = [c for c in ("impression_id", "click_id", "ad_id") if c in raw.columns]
        size = sum((F.coalesce(utf8_length(c), F.lit(0)) for c in [*ids, "occurred_at"]), F.lit(0))
        delay = (F.unix_micros("arrived_at") - F.unix_micros(lake_time("occurred_at"))) / F.lit(1e6)
        parts.append(
            raw.select(
                F.lit(DELIVERY_STREAMS[kind]).alias("stream"),
                minute_start("arrived_at").alias("at"),
                "batch_id",
                size.alias("_bytes"),
                delay.alias("_delay"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_batch = rows.groupBy("stream", "at", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_b"), F.max("_delay").alias("_d")
    )
    per_minute = per_batch.groupBy("stream", "at").agg(
        F.sum("_n").cast("double").alias("IncomingRecords"),
        F.sum("_b").cast("double").alias("IncomingBytes"),
        F.count(F.lit(1)).cast("double").alias("PutRecordBatch.Requests"),
        F.max("_d").cast("double").alias("DataFreshness"),
    )
    long = per_minute.select(
        "stream",
        "at",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value"))
                    for n in ("IncomingRecords", "IncomingBytes", "PutRecordBatch.Requests", "DataFreshness")
                ]
            )
        ).alias("_m"),
    )
    return long.where(F.col("_m.value").isNotNull()).select(
        F.lit(INGEST_NAMESPACE).alias("namespace"),
        F.col("_m.name").alias("name"),
        F.array(F.struct(F.lit("DeliveryStreamName").alias("name"), F.col("stream").alias("value"))).alias(
            "dimensions"
        ),
        "at",
        F.col("_m.value").alias("value"),
    )
