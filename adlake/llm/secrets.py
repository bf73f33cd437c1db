"""Credentials in text, told from widely copied examples by how many owners and texts hold them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, free_names, read_corpus
from adlake.llm.simhash import fingerprint, similar_groups
from adlake.llm.spans import SPAN_TYPE, digest, joined, replaced

KINDS = ("assign", "access", "hex", "key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
DIGIT = re.compile(r"[0-9]")
KEY_TAIL = re.compile(r"[A-Za-z0-9+/_-]*")
KEY_HEAD = re.compile(r"[A-Za-z0-9+/_-]*\Z")
#: A candidate key has this many characters and bits of entropy for each of them.
KEY_CHARS, KEY_BITS = 20, 3.2
#: A value held by more owners than this, and by more texts that are no copies of each other, is a copied example.
MAX_OWNERS = 1


def certain_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans found by pattern alone: assigned values of 8+ characters, access key IDs, long hex strings.

    A match that is too short is skipped with all its characters.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def candidate_keys(text: str, certain: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Long mixed runs of letters and digits that look random and touch no certain span."""
    found, at = [], 0
    while first := DIGIT.search(text, at):
        head, reach = first.start(), 64
        while True:  # the run may start before its first digit
            low = max(at, first.start() - reach)
            head = KEY_HEAD.search(text, low, first.start()).start()
            if head > low or low == at:
                break
            reach *= 4
        at = KEY_TAIL.match(text, first.start()).end()
        run = text[head:at]
        if len(run) >= KEY_CHARS and any(c.isalpha() for c in run):
            bits = -sum(n / len(run) * math.log2(n / len(run)) for n in Counter(run).values())
            if bits >= KEY_BITS and not any(s < at and head < e for s, _, e in certain):
                found.append((head, "key", at))
    return found


def value_hash(text: str, span: tuple[int, str, int]) -> str:
    """Hash of what a span holds; of an assignment only the assigned value, whatever name it is given."""
    start, kind, end = span
    value = ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
    return xxhash.xxh3_128_hexdigest(value.encode())


def candidates(docs: DataFrame) -> DataFrame:
    """Each row's certain spans and candidate keys, with a hash of each value; texts are identified by their MD5.

    ``docs`` has ``doc_id``, ``text`` and ``owner``; null texts count as empty.  ``print`` is the SimHash of a
    text that holds a span.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text or ""
                certain = certain_spans(text)
                spans = certain + candidate_keys(text, certain)
                out.append(([(*span, value_hash(text, span)) for span in spans],
                            np.uint64(fingerprint(text)).astype(np.int64) if spans else None))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "owner": batch["owner"], "content": batch["content"],
                                "spans": [s for s, _ in out], "print": pd.array([p for _, p in out], dtype="Int64")})

    return (docs.select("doc_id", "owner", "text", F.md5(F.coalesce("text", F.lit(""))).alias("content"))
            .mapInPandas(scan, "doc_id long, owner string, content string, "
                               "spans array<struct<start:int,kind:string,end:int,value:string>>, print long"))


def copied_examples(held: DataFrame, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Values that more than ``max_owners`` owners hold, in more than ``max_owners`` independent texts: (value).

    ``held`` has ``value``, ``owner`` and the ``print`` of the text.  Exact and near copies of one text count as
    one text, so a value isn't taken for an example because its document was copied.  Only texts whose values are
    spread over several owners are compared with each other.
    """
    spread = lambda text: (F.countDistinct("owner") > max_owners) & (F.countDistinct(text) > max_owners)
    wide = held.groupBy("value").agg(spread("print").alias("wide")).where("wide").select("value")
    held = checkpointed(held.distinct().join(wide, "value"))
    return (held.join(similar_groups(held.select("print")), "print", "left")
            .withColumn("text", F.coalesce("root", "print"))
            .groupBy("value").agg(spread("text").alias("wide")).where("wide").select("value"))


def judged_spans(found: DataFrame, max_owners: int = MAX_OWNERS) -> DataFrame:
    """What the owners of each value change about a text's certain spans: (content, added, copied).

    ``added`` are candidate keys that are no copied examples, ``copied`` the certain spans that are.  Texts with
    neither are left out.  Every value's owners and texts are counted over the whole corpus, whatever pattern
    found it.  A null owner counts as one owner.
    """
    held = found.where(F.size("spans") > 0).select(
        "content", "print", F.coalesce("owner", F.lit("")).alias("owner"), F.explode("spans").alias("span")
    ).select("content", "print", "owner", "span.*")
    examples = copied_examples(held.select("value", "owner", "print"), max_owners).withColumn("example", F.lit(True))
    span, key, example = F.struct("start", "kind", "end"), F.col("kind") == "key", F.col("example").isNotNull()
    return (held.select("content", "start", "kind", "end", "value").distinct().join(examples, "value", "left")
            .where(key != example).groupBy("content")
            .agg(F.collect_list(F.when(key, span)).alias("added"), F.collect_list(F.when(~key, span)).alias("copied")))


def find_secrets(docs: DataFrame, max_owners: int = MAX_OWNERS) -> DataFrame:
    """All secrets of each row: (doc_id, certain, added, copied), spans in code points of the whole text.

    ``copied`` lists those of the ``certain`` spans that hold a copied example.  One row per input row.
    An empty table gives an empty result.
    """
    found = checkpointed(candidates(docs))
    certain = F.transform(F.filter("spans", lambda s: s["kind"] != "key"),
                          lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    listed = lambda name: F.coalesce(name, F.array().cast(SPAN_TYPE)).alias(name)
    return (found.select("doc_id", "content", certain.alias("certain")).join(judged_spans(found, max_owners), "content", "left")
            .select("doc_id", "certain", listed("added"), listed("copied")))


def without_secrets(docs: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """The documents with each secret in their text replaced by its kind; ``n_chars``, if there, is brought up to date.

    Copied examples stay.  No row is dropped.  Texts without secrets, null texts among them, stay as they are.
    """
    content, judged = free_names(docs, "content", "judged")
    found = checkpointed(candidates(docs.select("doc_id", "text", F.col(owner).cast("string").alias("owner")))
                         .where(F.size("spans") > 0))
    changes = judged_spans(found, max_owners).select(F.col("content").alias(content), F.concat("added", "copied").alias(judged))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, changes: pd.Series) -> pd.Series:
        plain = lambda spans: {(s["start"], s["kind"], s["end"]) for s in (() if spans is None else spans)}
        # A judged span is either a key to add or a certain span to leave out.
        return pd.Series([t if not t else replaced(t, list(plain(c).symmetric_difference(certain_spans(t))))
                          for t, c in zip(texts, changes)], dtype=object)

    out = docs.withColumn(content, F.md5(F.coalesce("text", F.lit("")))).join(changes, content, "left")
    out = out.withColumn("text", cleaned(F.col("text"), F.col(judged)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of ``documents``, a document's source being the owner of what it holds.

    ``spans`` has all certain spans and the keys that are no copied examples; ``examples`` names those of the
    certain spans that are.
    """
    docs = read_corpus(spark, folder, "documents", "doc_id", "text", F.col("source").alias("owner"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    @F.pandas_udf("base_sha256 string, spans string, examples string")
    def listed(certain: pd.Series, added: pd.Series, copied: pd.Series) -> pd.DataFrame:
        plain = lambda spans: [(s["start"], s["kind"], s["end"]) for s in spans]
        return pd.DataFrame({"base_sha256": [digest(joined(plain(c), KINDS)) for c in certain],
                             "spans": [joined(plain(c) + plain(a), KINDS) for c, a in zip(certain, added)],
                             "examples": [joined(plain(c), KINDS) for c in copied]})

    return (find_secrets(docs).select("doc_id", *map(count, KINDS[:3]), listed("certain", "added", "copied").alias("out"))
            .select("doc_id", "n_assign", "n_access", "n_hex", "out.base_sha256", "out.spans", "out.examples"))
