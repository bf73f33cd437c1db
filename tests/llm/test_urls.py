"""URL rules and character models on URLs made up here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from adlake.llm import urls

RULES = {"good.test/": "allow", "good.test/bad/": "block", "spam.test/": "block"}


def made_urls() -> list[str | None]:
    rng = random.Random(6)
    word = lambda kinds: "".join(rng.choices(kinds, k=3))
    calm, loud = ["ka", "lo", "mi", "ne"], ["xx", "zz", "qx", "win"]
    made = []
    for _ in range(150):
        made += [f"https://{word(calm)}.good.test/{word(calm)}", f"http://spam.test/{word(loud)}?x={word(calm)}",
                 f"http://{word(calm)}.else.test/{word(calm)}#{word(loud)}", f"http://else.test/{word(loud)}"]
    return made + [None, "", "no scheme/here", "HTTP://WWW.Good.TEST/bad/X", "http://good.test", "http://notgood.test/", "x://?q"]


def test_rules(spark):
    cases = {"HTTP://WWW.Good.TEST/bad/X": ("www.good.test", "/bad/X", "good.test/bad/"), "http://good.test": ("good.test", "", None),
             "http://notgood.test/": ("notgood.test", "/", None), None: ("", "", None), "a/b": ("", "", None),
             "a://b/c://d/e?f#g": ("b", "/c://d/e", None), "x://good.test/#b": ("good.test", "/", "good.test/")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = urls.host_and_path(pages["url"])
    got = pages.select("url", host.alias("h"), path.alias("p"), urls.longest_rule(host, path, RULES).alias("r")).collect()
    assert {r.url: (r.h, r.p, r.r) for r in got} == cases


def plain_chance(counts: Counter, gram: str) -> float:
    """The same smoothing, by recursion over dictionaries of n-gram counts."""
    if not gram:
        return 1 / 256
    followers = [n for g, n in counts.items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
    short = plain_chance(counts, gram[1:])
    return (counts[gram] + len(followers) * short) / (sum(followers) + len(followers)) if followers else short


def test_ratios_match_plain_models(spark):
    rows = [("kalo", 1, 0), ("kami", 1, 0), ("zzka", 0, 1), ("neka", 0, 0)]
    counts = defaultdict(Counter)
    for text, good, bad in rows:
        padded = "\x02" * 4 + text
        for i in range(4, len(padded)):
            for n in range(1, 6):
                counts["good"][padded[i - n + 1:i + 1]] += good
                counts["bad"][padded[i - n + 1:i + 1]] += bad
    models = {side: +c for side, c in counts.items()}
    got = urls.gram_ratios(spark.createDataFrame(rows, "text string, accepted int, rejected int")).collect()
    assert {r.gram for r in got} == {g for c in counts.values() for g in c if len(g) == 5}
    for r in got:
        assert r.ratio == pytest.approx(math.log(plain_chance(models["good"], r.gram) / plain_chance(models["bad"], r.gram)))


def test_every_row_is_judged(spark):
    made = made_urls()
    pages = spark.createDataFrame([(i % 500, u, "x") for i, u in enumerate(made)] + [(None, made[0], "x"), (1, made[1], "x")],
                                  "page_id long, url string, verdict string")
    out = urls.judge_urls(pages, RULES).collect()
    assert len(out) == pages.count()
    free = [r for r in out if r.host.endswith("else.test")]
    right = sum((r.verdict == "allow") == (r.host != "else.test") for r in free)
    assert right >= 0.95 * len(free) and len(free) == 300
    assert all(r.verdict == RULES[r.rule] for r in out if r.rule)
    assert urls.judge_urls(pages.limit(0), RULES).collect() == []
