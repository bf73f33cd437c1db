"""Conversation repair against trying every edit, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from adlake.llm import turns

LEGAL = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows: list[tuple]) -> tuple[int, str, str]:
    """The cheapest edits by trying all, with up to two inserted turns in each place."""
    inserts = [()] + [x for n in (1, 2) for x in itertools.product([("I", "user", ""), ("I", "assistant", "")], repeat=n)]
    partial = [(0, "", "", [])]  # cost, letters, role initials, lines
    for last in range(2):
        for (_, role, text), fault in [*zip(rows, faults(rows))] if not last else [((None, None, None), None)]:
            new = []
            for cost, letters, initials, lines in partial:
                for extra in inserts:
                    before = (cost + 5 * len(extra), letters + "I" * len(extra), initials + "".join(r[0] for _, r, _ in extra), lines + [f"{r}:{t}" for _, r, t in extra])
                    if last:
                        new.append(before)
                        continue
                    c, l, i, own = before
                    new.append((c + 2, l + "D", i, own))
                    if fault not in ("blank", "duplicate"):
                        more = 5 if fault else 0
                        new += [(c + more, l + "K", i + (role[:1] or '?'), own + [f"{role}:{text}"])]
                        new += [(c + 1 + more, l + "R", i + r[0], own + [f"{r}:{text}"]) for r in ("user", "assistant")]
            partial = [p for p in new if re.fullmatch(r"s?(ua)*u?", p[2])]
            least = min(p[0] for p in partial)
            partial = [p for p in partial if p[0] <= least + 12]
    cost, letters, _, lines = min(p for p in partial if LEGAL.fullmatch(p[2]))
    return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int, count: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "assistant", "user", "system", "tool", "", " "], ["Hi.", "Why?", "Well", " ", "", "So!\n", "é", "Yes."]
    return {c: [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for c in range(count)}


def test_same_as_trying_all(spark):
    made = made_up(1, 250)
    rows = [(c, *r, 0) for c, own in made.items() for r in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    got = {r.conv_id: r for r in turns.repair_reports(table).collect()}
    assert set(got) == set(made)
    for c, own in made.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        numbers, found = [t for t, _, _ in own if t is not None], faults(own)
        assert got[c].gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == plain_repair(own), own
    lines = {}
    for r in sorted(turns.repaired_turns(table).collect(), key=lambda r: (r.conv_id, r.position)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() == got[c].repaired_sha256 for c in made)


def test_null_ids_long_conversations_and_no_rows(spark):
    long = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}." if i % 3 else " ") for i in range(5000)]
    table = spark.createDataFrame([(None, None, None, None), (None, 2, "user", "A."), (None, 3, "assistant", "x" * 100_000 + "."), *long],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in turns.repair_reports(table).collect()}
    assert got[None].audit == "DKK" and got[None].blank == 1 and len(got[7].audit) >= 5000
    assert turns.repair_reports(table.limit(0)).collect() == [] and turns.repaired_turns(table.limit(0)).collect() == []


def test_only_undecided_turns_are_held():
    repairer, held = turns.Repairer(), []
    for i in range(2000):
        list(repairer.add(turns.Turn(1, i, ("user", "assistant")[i % 2], "Fine.", None)))
        depth = max(node.depth for _, node in repairer.alive.values()) - repairer.root.depth
        held.append(depth)
    assert max(held) < 20
