"""Identifier checks, and a short form of identifiers for shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A UUID in its 8-4-4-4-12 hexadecimal form, either case; the version is not checked.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
_PACKED_PATTERN = UUID_PATTERN.replace("A-F", "")
# Forms the traffic lookup accepts for an ad ID: hyphenated, in braces, as a URN, or 32 bare digits.
_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
LOOKUP_ID_PATTERN = rf"^(?:(?i:urn:uuid:)({_HYPHENATED})|\{{({_HYPHENATED})\}}|({_HYPHENATED})|({_HEX}{{32}}))\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(text: Column | str) -> Column:
    """True when ``text`` is exactly a hyphenated UUID; null stays null."""
    return _c(text).rlike(UUID_PATTERN)


def canonical_lookup_id(text: Column | str) -> Column:
    """Lower-case hyphenated form of a lookup ad ID, or null when it is not one."""
    t = _c(text)
    hyphenated = F.coalesce(
        *[F.nullif(F.regexp_extract(t, LOOKUP_ID_PATTERN, g), F.lit("")) for g in (1, 2, 3)]
    )
    bare = F.nullif(F.regexp_extract(t, LOOKUP_ID_PATTERN, 4), F.lit(""))
    from_bare = F.concat_ws(
        "-",
        F.substring(bare, 1, 8),
        F.substring(bare, 9, 4),
        F.substring(bare, 13, 4),
        F.substring(bare, 17, 4),
        F.substring(bare, 21, 12),
    )
    return F.lower(F.coalesce(hyphenated, F.when(bare.isNotNull(), from_bare)))


# What precedes every packed text that is no UUID: nothing else is longer than the 16 bytes of a UUID.
_TEXT_MARK = bytes(17)


def packed(text: Column | str) -> Column:
    """``text`` as bytes: 16 for a UUID in lower case, the marked text itself for any other; null stays null.

    Different texts have different bytes, so packed texts can be joined and grouped in place of the texts.  UUIDs are random
    and hardly compress, so this halves what a shuffle of them writes.
    """
    t = _c(text)
    return F.when(t.rlike(_PACKED_PATTERN), F.unhex(F.replace(t, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.lit(_TEXT_MARK), t.cast("binary")))


def unpacked(data: Column | str) -> Column:
    """The text that ``packed`` made ``data`` from."""
    b = _c(data)
    parts = [F.hex(F.substring(b, start, length)) for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    return F.when(F.octet_length(b) == 16, F.lower(F.concat_ws("-", *parts))).otherwise(
        F.substring(b, len(_TEXT_MARK) + 1, 2**31 - 1).cast("string"))


def pack_texts(df: DataFrame) -> DataFrame:
    """``df`` with every text column packed."""
    return df.select(*[packed(n).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes])


def utf8_length(text: Column | str) -> Column:
    """Length of a text in UTF-8 bytes."""
    return F.octet_length(_c(text))
