"""Personal data in text: fixed patterns, and a skip-chain conditional random field for what they miss."""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.frames import checkpointed, read_corpus
from adlake.llm.spans import SPAN_TYPE, digest, joined

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be personal data though no pattern is sure: numbers with their separators, and names with an @.
CANDIDATE = re.compile(r"[^\s@]*@[^\s@]*|[+(]?[0-9](?:[\x20().-]{0,2}[0-9])*")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_OTHER = re.compile(r"[^0-9]")
FEATURES = 4096
#: The probability from which a candidate is reported, and the change of messages at which they count as settled.
SURE, SETTLED = 0.9, 1e-3
#: Edges that stand for what is known without data, the share of them on which places with one core differ in label, and the
#: weight of neighbours, whose labels are counted apart from everything else that tells them.
PRIOR_EDGES, DIFFER, NEIGHBOUR_WEIGHT = 10.0, 0.01, 0.5


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans that always count; a match that fails its check is skipped with all its characters."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, "email", domain.end()))
            free = domain.end()
        at = text.find("@", max(free, at + 1))
    if _DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in ADDRESS.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = _OTHER.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), "card", m.end()))
        if "+" in text:
            found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(_OTHER.sub("", m[0])) <= 15]
    return found


def describe(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a candidate: its shape, number of digits, neighbouring words and characters."""
    own = text[start:end]
    before, after = text[max(0, start - 24):start], text[end:end + 24]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "0", own))[:24]
    marks = (f"shape {shape}", f"digits {min(20, len(_OTHER.sub('', own)))}", f"before {before.lower().split()[-1:]}",
             f"after {after.lower().split()[:1]}", f"edges {before[-1:].isalnum()} {after[:1].isalnum()}")
    return [zlib.crc32(m.encode("utf-8", "replace")) % FEATURES for m in marks]


def nodes(text: str, certain: list[tuple[int, str, int]]) -> list[tuple[int, int, int, str, list[int]]]:
    """The field's nodes in text order: (start, end, label, core, features).

    The label is that of a certain span, 0 for what can't be personal data, and -1 where it is open.  Candidates
    with one core, the last nine digits of a number or the name before an @, stand for the same thing.
    """
    out = [(s, e, LABELS.index(k)) for s, k, e in certain]
    at = 0
    for start, end in [*sorted((s, e) for s, _, e in certain), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, at, max(at, start)):
            digits = len(_OTHER.sub("", m[0]))
            glued = text[m.start() - 1:m.start()].isalnum() or text[m.end():m.end() + 1].isalnum()
            out.append((m.start(), m.end(), -1 if "@" in m[0] or 7 <= digits <= 19 and not glued else 0))
        at = max(at, end)
    named = []
    for start, end, label in sorted(out):
        own = text[start:end]
        core = own.partition("@")[0].lower() if "@" in own else _OTHER.sub("", own)[-9:]
        named.append((start, end, label, core if len(core) >= 5 else "", describe(text, start, end)))
    return named


def edges(cores: list[str], labels: list[int], first: int = 0) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain edges between neighbouring nodes of a text, and skip edges from one node of each core to all others with it.

    That one is the first certain one, or else the first, so what is certain in one place reaches every other in one step.
    """
    hubs: dict[str, int] = {}
    for i, (core, label) in enumerate(zip(cores, labels)):
        if core and (core not in hubs or label > 0 >= labels[hubs[core]]):
            hubs[core] = i
    skips = [(first + hubs[core], first + i) for i, core in enumerate(cores) if core and hubs[core] != i]
    return [(i, i + 1) for i in range(first, first + len(cores) - 1)], skips


def scanned(docs: DataFrame) -> DataFrame:
    """Certain spans and nodes of each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            certain = [certain_spans(t or "") for t in rows["text"]]
            found = [nodes(t or "", c) if c or t and (_DIGIT.search(t) or "@" in t) else [] for t, c in zip(rows["text"], certain)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "certain": certain, "nodes": found})

    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id long, certain {SPAN_TYPE}, nodes array<struct<start:int,end:int,label:int,core:string,features:array<int>>>")


def train(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Potentials of the field from all nodes with a known label, trained piece by piece.

    Returns the log weight of each (feature, label) and of each pair of labels: for chain edges how much more often they meet
    than they would by chance, for skip edges how likely places with one core agree or differ, whatever their label.  Every task counts its own nodes; Spark adds up the counts, whose number is fixed.
    """
    k = len(LABELS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        single, pairs = np.zeros((FEATURES, k), dtype=np.int64), np.zeros((2, k, k), dtype=np.int64)
        for rows in batches:
            for own in rows["nodes"]:
                for n in own:
                    if n["label"] >= 0:
                        single[n["features"], n["label"]] += 1
                for kind, links in enumerate(edges([n["core"] for n in own], [n["label"] for n in own])):
                    for i, j in links:
                        if own[i]["label"] >= 0 and own[j]["label"] >= 0:
                            pairs[kind, own[i]["label"], own[j]["label"]] += 1
        counts = np.concatenate([single.ravel(), pairs.ravel()])
        yield pd.DataFrame({"place": np.flatnonzero(counts), "n": counts[counts > 0]})

    summed = found.select("nodes").where(F.size("nodes") > 0).mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts = np.zeros(FEATURES * k + 2 * k * k)
    for row in summed.toLocalIterator():
        counts[row["place"]] = row["n"]
    single, pairs = counts[:FEATURES * k].reshape(-1, k), counts[FEATURES * k:].reshape(2, k, k)
    # A label without examples says nothing about any feature, and neither does a feature that was never seen.
    usual = single.sum(axis=1, keepdims=True) / max(single.sum(), 1)
    weights = np.log(np.where(usual > 0, (single + usual) / (single.sum(axis=0) + 1) / np.where(usual > 0, usual, 1), 1))
    chain = pairs[0] + pairs[0].T + 1
    apart = chain.sum(axis=1, keepdims=True) * chain.sum(axis=0, keepdims=True) / chain.sum()
    differ = (pairs[1].sum() - np.trace(pairs[1]) + DIFFER * PRIOR_EDGES) / (pairs[1].sum() + PRIOR_EDGES)
    skip = np.where(np.eye(k, dtype=bool), np.log(1 - differ), np.log(differ / (k - 1)))
    return weights, np.stack([NEIGHBOUR_WEIGHT * np.log(chain / apart), skip])


def beliefs(own: np.ndarray, links: list[list[tuple[int, int]]], pairs: np.ndarray) -> np.ndarray:
    """Label probabilities of each node once the messages over chain and skip edges have settled.

    Messages change by ever smaller steps, so they settle on every graph.  Graphs of several texts can be handled together, as no edge joins them.
    """
    ends = np.array([e for kind in links for e in kind], dtype=np.int64).reshape(-1, 2)
    kind = np.repeat([0, 1], [len(x) for x in links])
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    table, back = np.concatenate([pairs[kind]] * 2), np.roll(np.arange(2 * len(ends)), len(ends))
    messages = np.zeros((2 * len(ends), own.shape[1]))
    for turn in itertools.count() if len(ends) else ():
        total = own.copy()
        np.add.at(total, target, messages)
        new = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + table, axis=1)
        change = (new - new.max(axis=1, keepdims=True) - messages) * 25 / (50 + turn)
        messages += change
        if np.abs(change).max() < SETTLED:
            break
    total = own.copy()
    np.add.at(total, target, messages)
    powers = np.exp(total - total.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of each row: (doc_id, certain, added), spans in code points of the whole text.

    Certain spans fix their nodes' labels; open candidates take theirs from their own features, from their
    neighbours and from other places in the text where the same number or name stands.  One row per input row; null
    texts have no spans; an empty table gives an empty result.
    """
    found = checkpointed(scanned(docs))
    weights, pairs = train(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            added = [[] for _ in range(len(rows))]
            own, links, places = [], [[], []], []
            for i, found_here in enumerate(rows["nodes"]):
                if any(n["label"] < 0 for n in found_here):
                    for kind, more in enumerate(edges([n["core"] for n in found_here], [n["label"] for n in found_here], len(own))):
                        links[kind] += more
                    for n in found_here:
                        fixed = np.where(np.arange(len(LABELS)) == n["label"], 0.0, -30.0)
                        own.append(weights[n["features"]].sum(axis=0) if n["label"] < 0 else fixed)
                        places.append((i, n))
            for (i, n), chance in zip(places, beliefs(np.array(own), links, pairs) if own else ()):
                if n["label"] < 0 and chance.argmax() and chance.max() >= SURE:
                    added[i].append((n["start"], LABELS[chance.argmax()], n["end"]))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "certain": rows["certain"], "added": added})

    return found.mapInPandas(run, f"doc_id long, certain {SPAN_TYPE}, added {SPAN_TYPE}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of ``documents``."""
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    @F.pandas_udf("base_sha256 string, spans string")
    def listed(certain: pd.Series, added: pd.Series) -> pd.DataFrame:
        plain = lambda spans: [(s["start"], s["kind"], s["end"]) for s in spans]
        return pd.DataFrame({"base_sha256": [digest(joined(plain(c), KINDS)) for c in certain],
                             "spans": [joined(plain(c) + plain(a), KINDS) for c, a in zip(certain, added)]})

    found = find_personal_data(read_corpus(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", *map(count, KINDS), listed("certain", "added").alias("out")).select(
        "doc_id", *[f"n_{k}" for k in KINDS], "out.base_sha256", "out.spans")
