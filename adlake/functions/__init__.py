"""Column expressions shared by the jobs: time parsing, ID checks, JSON access."""

from adlake.functions.ids import canonical_lookup_id, is_uuid, utf8_length
from adlake.functions.times import day_text, lake_time, metric_time, minute_start, wire_time

__all__ = [
    "canonical_lookup_id",
    "day_text",
    "is_uuid",
    "lake_time",
    "metric_time",
    "minute_start",
    "utf8_length",
    "wire_time",
]
