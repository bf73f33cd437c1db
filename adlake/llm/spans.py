"""Marked spans of a text: (start, kind, end) in code points, end exclusive."""

from __future__ import annotations

import hashlib

SPAN_TYPE = "array<struct<start:int,kind:string,end:int>>"


def joined(spans: list[tuple[int, str, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then by the kinds' order, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for s, k, e in sorted(spans, key=lambda x: (x[0], order[x[1]], x[2])))


def digest(text: str) -> str:
    """SHA-256 of a text in lower-case hex."""
    return hashlib.sha256(text.encode()).hexdigest()


def replaced(text: str, spans: list[tuple[int, str, int]]) -> str:
    """The text with every span replaced by ``[kind]``; of overlapping spans the first gives the name."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
