"""Capture batches: validate posted bodies, split them into events, check each event.

The capture endpoints take ``{"impressions": [...]}`` or ``{"clicks": [...]}``
with 1 to 500 events and no other key.  A batch that breaks these rules is
refused whole; inside a valid batch each event is accepted or refused on its
own, and the response lists the refused positions.

All of it is row-local: each request row is parsed once, and the per-event
checks run over the event array with higher-order functions or an explode,
so no step shuffles.  The same functions serve batch and streaming input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.capture_json import (
    ALL_FIELDS,
    as_object,
    events_under,
    field_text,
    object_error,
    value_kind,
    with_json_object,
)
from adlake.functions.selection import rows_where
from adlake.schemas import EVENT_FIELDS

MAX_EVENTS = 500

log = logging.getLogger(__name__)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``_obj`` (the body object), ``_events``, ``event_count`` and ``batch_valid``."""
    return (
        with_json_object(requests, "body", "_obj")
        .withColumn("_events", events_under(F.col("_obj"), F.col("kind")))
        .withColumn("event_count", F.array_size("_events").cast("int"))
        .withColumn(
            "batch_valid",
            F.coalesce(
                (F.array_size(F.map_keys("_obj")) == 1)
                & F.array_contains(F.map_keys("_obj"), F.col("kind"))
                & F.col("event_count").between(1, MAX_EVENTS),
                F.lit(False),
            ),
        )
    )


def validate_batches(requests: DataFrame) -> DataFrame:
    """Batch rules per request: ``(request_id, kind, batch_valid, event_count)``."""
    return parse_requests(requests).select("request_id", "kind", "batch_valid", "event_count")


def _exploded(parsed: DataFrame, *keep: str, valid_only: bool = False) -> DataFrame:
    """One row per event; with ``valid_only`` only events of valid batches."""
    events = F.when(F.col("batch_valid"), F.col("_events")) if valid_only else F.col("_events")
    return parsed.select(*keep, "kind", F.posexplode(events).alias("pos", "_event")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def unpack_batches(requests: DataFrame) -> DataFrame:
    """One row per submitted event of every body holding an array under its kind.

    Field texts are kept as sent; a number or boolean keeps its JSON text.
    ``extra_keys`` lists other keys sorted by code point, null for a non-object.
    """
    ev = _exploded(parse_requests(requests), "request_id").withColumn("_o", as_object(F.col("_event")))
    fields = [field_text(F.col("_o"), f).alias(f) for f in ALL_FIELDS]
    extra = F.array_sort(F.array_except(F.map_keys("_o"), F.array(*[F.lit(f) for f in ALL_FIELDS])))
    return ev.select("request_id", "kind", "pos", *fields, extra.alias("extra_keys"))


def validate_events(requests: DataFrame) -> DataFrame:
    """Every event of every valid batch with ``valid`` and an ``error_code`` reason."""
    ev = _exploded(parse_requests(requests), "request_id", valid_only=True).withColumn("_o", as_object(F.col("_event")))
    code = object_error(F.col("_o"), F.col("kind"))
    return ev.select("request_id", "pos", code.isNull().alias("valid"), code.alias("error_code"))


def checked_events(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Events of valid batches with their fields as sent, ``error_code`` and ``arrived_at``.

    ``arrived_at`` is the request's ``received_at``.  ``kind`` restricts the
    requests to one endpoint.
    """
    src = requests if kind is None else requests.where(F.col("kind") == kind)
    ev = _exploded(parse_requests(src), "request_id", "received_at", valid_only=True)
    ev = ev.withColumn("_o", as_object(F.col("_event")))
    return ev.select(
        "kind",
        "request_id",
        "pos",
        *[field_text(F.col("_o"), f).alias(f) for f in ALL_FIELDS],
        F.col("received_at").alias("arrived_at"),
        object_error(F.col("_o"), F.col("kind")).alias("error_code"),
    )


def accepted_events(checked: DataFrame, kind: str) -> DataFrame:
    """Accepted events of one kind in landed form: request, position, fields, arrival."""
    accepted = (F.col("kind") == kind) & F.col("error_code").isNull()
    row = F.struct("request_id", "pos", *EVENT_FIELDS[kind], "arrived_at")
    return checked.select(F.inline(rows_where(accepted, row)))


def capture_results(requests: DataFrame) -> DataFrame:
    """Per valid batch: events, accepted, failed count and refused positions (ascending)."""
    parsed = parse_requests(requests)
    objects = F.transform("_events", as_object)
    codes = F.transform(objects, lambda o, i: F.when(object_error(o, F.col("kind")).isNotNull(), i))
    failed = F.filter(codes, lambda p: p.isNotNull()).cast("array<int>")
    result = F.struct(
        F.col("event_count").alias("events"),
        (F.col("event_count") - F.array_size(failed)).cast("int").alias("accepted"),
        F.array_size(failed).cast("int").alias("failed_count"),
        failed.alias("failed_positions"),
    )
    return parsed.select("request_id", F.inline(rows_where(F.col("batch_valid"), result)))


def results_of(checked: DataFrame) -> DataFrame:
    """``capture_results`` from events that are checked already; a batch holds at most ``MAX_EVENTS`` of them."""
    refused = F.array_sort(F.collect_list(F.when(F.col("error_code").isNotNull(), F.col("pos"))))
    return checked.groupBy("request_id").agg(F.count("*").cast("int").alias("events"), refused.alias("failed_positions")).select(
        "request_id", "events", (F.col("events") - F.size("failed_positions")).alias("accepted"),
        F.size("failed_positions").alias("failed_count"), "failed_positions")


def infer_event_schema(requests: DataFrame) -> DataFrame:
    """Fields seen per kind across all object events, their JSON kinds and nullability.

    Two small aggregates: fields per ``(kind, field)`` and events per kind,
    both combined map-side before the shuffle; their join is between
    aggregates whose sizes are bounded by the number of distinct field names.
    """
    ev = _exploded(parse_requests(requests), "request_id").withColumn("_o", as_object(F.col("_event")))
    objects = ev.where(F.col("_o").isNotNull())
    per_kind = objects.groupBy("kind").agg(F.count(F.lit(1)).alias("_events"))
    entries = objects.select("kind", F.explode("_o").alias("field", "_v")).withColumn("_t", value_kind(F.col("_v")))
    per_field = entries.groupBy("kind", "field").agg(
        F.count(F.lit(1)).alias("events_with_field"),
        F.count_if(F.col("_t") == "null").alias("_nulls"),
        F.collect_set(F.when(F.col("_t") != "null", F.col("_t"))).alias("_types"),
    )
    return per_field.join(per_kind, "kind").select(
        "kind",
        "field",
        F.array_sort(F.col("_types")).alias("json_types"),
        ((F.col("events_with_field") < F.col("_events")) | (F.col("_nulls") > 0)).alias("nullable"),
        "events_with_field",
    )


def merge_known_fields(inferred: DataFrame, known: DataFrame) -> DataFrame:
    """Merge a fresh schema inference into the known one.

    New fields are added; a known field no event holds any more is kept, as
    nullable with zero events, and logged.  JSON kinds seen before or now are
    both kept.  Both inputs are one row per ``(kind, field)``, so the join and
    the logged list are bounded by the number of field names.
    """
    k = known.select(
        "kind", "field", F.col("json_types").alias("_kt"), F.col("nullable").alias("_kn")
    )
    merged = inferred.join(k, ["kind", "field"], "full")
    gone = merged.where(F.col("events_with_field").isNull()).select("kind", "field").collect()
    for row in gone:
        log.warning("field %s of %s events no longer appears; kept in the schema", row.field, row.kind)
    return merged.select(
        "kind",
        "field",
        F.array_sort(F.array_union(F.coalesce("json_types", F.array().cast("array<string>")),
                                   F.coalesce("_kt", F.array().cast("array<string>")))).alias("json_types"),
        F.when(F.col("events_with_field").isNull(), F.lit(True)).otherwise(F.col("nullable")).alias("nullable"),
        F.coalesce("events_with_field", F.lit(0).cast("bigint")).alias("events_with_field"),
    )
