"""Personal data in made-up texts; every address and number below is invented for the test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from adlake.llm import pii


def luhn(digits: str) -> bool:
    odd = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(odd)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """All matches of the four patterns as they stand, the failing ones dropped afterwards."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda kind, pattern, good: [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m)]
    return (find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True)
            + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split(".")))
            + find("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)))
            + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15))


def made_texts() -> list[str]:
    rng = random.Random(8)
    parts = ["ann.b@mail.test", "x@y", "@a.b", "a@b.c%d@e.f", "1.2.3.4", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112",
             "+1 (319) 555-0132", "+12", "00.000.0001.1", "no data", "é", " ", "-", "7", "@", "."]
    return ["", "@@a@b.cc", "a@b.c@d.e"] + ["".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(400)]


def test_certain_spans():
    for text in made_texts():
        assert pii.certain_spans(text) == plain_spans(text), text


def test_messages_are_exact_on_a_tree():
    rng = np.random.default_rng(0)
    own, pairs = rng.normal(size=(4, 5)), rng.normal(size=(2, 5, 5))
    pairs = pairs + pairs.transpose(0, 2, 1)
    links = [[(0, 1), (1, 2)], [(1, 3)]]
    exact = np.zeros((4, 5))
    for labels in itertools.product(range(5), repeat=4):
        score = sum(own[i, a] for i, a in enumerate(labels)) + sum(pairs[k, labels[i], labels[j]] for k in (0, 1) for i, j in links[k])
        exact[range(4), labels] += np.exp(score)
    assert pii.beliefs(own, links, pairs) == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=0.01)


def test_repeated_number_takes_its_label(spark):
    rng = random.Random(9)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    rows = []
    for i in range(300):
        phone = number()
        rows.append((i, f"call +1 {phone} today, item {rng.randint(1, 99)} or +1 {phone} at night"))
    phone = number()
    rows += [(1000, f"call +1 {phone} or {phone} now"), (None, None), (1001, ""), (1001, "ann@mail.test " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = pii.find_personal_data(docs).collect()
    assert len(out) == len(rows)
    last = next(r for r in out if r.doc_id == 1000)
    start = rows[300][1].rindex(phone)
    assert [tuple(s) for s in last.added] == [(start, "phone", start + len(phone))]
    assert sum(len(r.certain) for r in out) == 300 * 2 + 1 + 20_000
    assert pii.find_personal_data(docs.limit(0)).collect() == []


def test_every_repeat_of_a_marked_number_is_found(spark):
    """Only phone numbers are marked here, and none of them twice; one in each later text is repeated without its mark."""
    rng = random.Random(10)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"call +1 {number()} today") for i in range(300)]
    for repeats in (1, 5, 20, 80):
        phone = number()
        rows.append((1000 + repeats, f"call +1 {phone} now" + f", or {phone} again" * repeats + f", order {number()} is late"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for row in pii.find_personal_data(docs).where("doc_id >= 1000").collect():
        text = dict(rows)[row.doc_id]
        phone = text[8:20]
        expected = [(m.start(), "phone", m.end()) for m in re.finditer(re.escape(phone), text)][1:]
        assert sorted(map(tuple, row.added)) == expected and len(expected) == row.doc_id - 1000
