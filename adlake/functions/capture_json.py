"""Reading posted capture bodies with Spark's VARIANT type.

A body is accepted as "one JSON object" only when it parses completely: the
text is wrapped as ``[body, END]`` before parsing, so trailing text after the
object (which a lone parse would ignore) either breaks the parse or shifts the
end marker out of place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.ids import is_uuid
from adlake.functions.times import wire_time
from adlake.schemas import EVENT_FIELDS, REQUIRED_FIELDS

# End marker appended after a body before parsing; no real body ends with it.
END_MARK = "\u0000adlake-end-of-body"
_END_MARK_JSON = '"\\u0000adlake-end-of-body"'
# JSON kinds reported by schema inference.
JSON_KINDS = ("string", "number", "boolean", "object", "array")
ID_FIELDS = ("impression_id", "click_id", "ad_id")
ALL_FIELDS = ("impression_id", "click_id", "ad_id", "occurred_at")

# Reasons an event is refused, in the order they are checked.
NOT_OBJECT = "not_object"
UNKNOWN_FIELD = "unknown_field"
MISSING_FIELD = "missing_field"
NOT_STRING = "not_string"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` plus ``out``: ``map<string, variant>`` of ``text`` when it is exactly one JSON object.

    The text is parsed once, into a column of its own; the object is then
    taken from that column, so no expression repeats the parse.  Of a key that
    an object repeats the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), F.lit(_END_MARK_JSON), F.lit("]")))
    parts = F.col("_json_parts")
    complete = (F.array_size(parts) == 2) & (
        F.try_variant_get(F.try_element_at(parts, F.lit(2)), "$", "string") == F.lit(END_MARK)
    )
    obj = F.when(complete, F.try_variant_get(F.try_element_at(parts, F.lit(1)), "$", "map<string,variant>"))
    return (
        df.withColumn("_json_parts", F.try_variant_get(wrapped, "$", "array<variant>"))
        .withColumn(out, obj)
        .drop("_json_parts")
    )


def events_under(obj: Column, key: Column) -> Column:
    """The array held under ``key`` of a body object, or null when it is not an array."""
    return F.try_variant_get(F.try_element_at(obj, key), "$", "array<variant>")


def as_object(event: Column) -> Column:
    """An event as ``map<string, variant>``, or null when it is not a JSON object."""
    return F.try_variant_get(event, "$", "map<string,variant>")


def value_kind(v: Column) -> Column:
    """JSON kind of a variant value: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def field_text(obj: Column, key: str) -> Column:
    """Text of a field: a JSON string decoded, another scalar as its JSON text, null when absent or null."""
    v = F.try_element_at(obj, F.lit(key))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def _kind_list(kind: Column, lists: dict[str, list[str]]) -> Column:
    return F.when(kind == "clicks", F.array(*[F.lit(x) for x in lists["clicks"]])).otherwise(
        F.array(*[F.lit(x) for x in lists["impressions"]])
    )


def event_error(event: Column, kind: Column) -> Column:
    """Why an event of ``kind`` is refused, or null when it is accepted.

    An event is a JSON object whose keys are among the kind's fields, holding
    every required field, with every present value a JSON string, every ID a
    hyphenated UUID and ``occurred_at`` a wire time.
    """
    return object_error(as_object(event), kind)


def object_error(obj: Column, kind: Column) -> Column:
    """``event_error`` for an event already taken as ``map<string, variant>`` (null if not an object)."""
    keys = F.map_keys(obj)
    extra = F.array_except(keys, _kind_list(kind, EVENT_FIELDS))
    missing = F.array_except(_kind_list(kind, REQUIRED_FIELDS), keys)
    not_string = F.exists(F.map_values(obj), lambda v: F.schema_of_variant(v) != F.lit("STRING"))

    def text(k: str) -> Column:
        return F.try_variant_get(F.try_element_at(obj, F.lit(k)), "$", "string")

    bad_id = F.lit(False)
    for k in ID_FIELDS:
        bad_id = bad_id | F.coalesce(~is_uuid(text(k)), F.lit(False))
    bad_time = wire_time(text("occurred_at")).isNull()
    return (
        F.when(obj.isNull(), F.lit(NOT_OBJECT))
        .when(F.array_size(extra) > 0, F.lit(UNKNOWN_FIELD))
        .when(F.array_size(missing) > 0, F.lit(MISSING_FIELD))
        .when(not_string, F.lit(NOT_STRING))
        .when(bad_id, F.lit(BAD_ID))
        .when(bad_time, F.lit(BAD_TIME))
    )
