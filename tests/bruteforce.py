"""Plain-Python statements of the capture and lookup rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import re
from typing import Any

EVENT_FIELDS = {
    "impressions": ["impression_id", "ad_id", "occurred_at"],
    "clicks": ["impression_id", "click_id", "ad_id", "occurred_at"],
}
REQUIRED = {"impressions": ["ad_id", "occurred_at"], "clicks": ["impression_id", "ad_id", "occurred_at"]}
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
WIRE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?")


def _reject_constant(_: str) -> Any:
    raise ValueError("not JSON")


def body_object(body: str | None) -> dict | None:
    if body is None:
        return None
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def batch(kind: str, body: str | None) -> tuple[bool, int | None]:
    obj = body_object(body)
    arr = obj.get(kind) if obj is not None else None
    count = len(arr) if isinstance(arr, list) else None
    valid = obj is not None and list(obj) == [kind] and count is not None and 1 <= count <= 500
    return valid, count


def real_time(text: str) -> bool:
    try:
        dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def event_valid(kind: str, e: Any) -> bool:
    if not isinstance(e, dict):
        return False
    if any(k not in EVENT_FIELDS[kind] for k in e):
        return False
    if any(k not in e for k in REQUIRED[kind]):
        return False
    if any(not isinstance(v, str) for v in e.values()):
        return False
    if any(k in e and not UUID.fullmatch(e[k]) for k in ("impression_id", "click_id", "ad_id")):
        return False
    t = e["occurred_at"]
    return bool(WIRE.fullmatch(t)) and real_time(t)


def field_text(e: Any, key: str) -> str | None:
    if not isinstance(e, dict) or e.get(key) is None:
        return None
    v = e[key]
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


HEX32 = re.compile(r"[0-9a-fA-F]{32}")
DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LIMIT = re.compile(r"[+-]?[0-9]+")


def lookup_id(text: str) -> str | None:
    s = text
    if len(s) == 45 and s[:9].lower() == "urn:uuid:":
        s = s[9:]
    elif len(s) == 38 and s[0] == "{" and s[-1] == "}":
        s = s[1:-1]
    elif HEX32.fullmatch(s):
        s = f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    return s.lower() if UUID.fullmatch(s) else None


def day(text: str) -> dt.date | None:
    if not DAY.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def lookup(req: dict, store: dict[str, list[tuple[str, int, int]]]):
    """``(status, count, next, days)`` for one request against ``{ad_id: [(day, imps, clicks)]}``."""
    today = req["requested_at"].date()
    ad = lookup_id(req["ad_id"])
    start = today if req["start"] is None else day(req["start"])
    end = today if req["end"] is None else day(req["end"])
    page = None if req["page"] is None else day(req["page"])
    lim_text = req["limit"]
    lim = None
    lim_ok = True
    if lim_text is not None:
        lim_ok = bool(LIMIT.fullmatch(lim_text)) and -(2**63) <= int(lim_text) < 2**63
        lim = int(lim_text) if lim_ok else None
    ok = ad is not None and start is not None and end is not None and lim_ok
    ok = ok and (req["page"] is None or page is not None) and start <= end
    if not ok:
        return (400, None, None, None)
    days = sorted(d for d in store.get(ad, []) if start.isoformat() <= d[0] <= end.isoformat()
                  and (page is None or d[0] > page.isoformat()))
    take = days if lim is None or lim <= 0 else days[:lim]
    nxt = take[-1][0] if len(days) > len(take) else ""
    return (200, len(take), nxt, tuple(take))
