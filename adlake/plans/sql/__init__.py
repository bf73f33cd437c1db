"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``.sql`` file holds one query over the captured tables registered as
views under their own names.  A query may use the lake views defined in
``lake_views.sql`` (``lake_impressions``, ``lake_clicks``,
``advertising_rows``, ``advertising_table``, ``run_days``); ``reference_query`` prepends them as common table
expressions, so the result is one self-contained statement.  Tests run them
with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _views() -> dict[str, str]:
    """The shared views, by name, each as ``name AS (...)`` text."""
    text = _strip_comments((_HERE / "lake_views.sql").read_text())
    starts = [(m.group(1), m.start()) for m in re.finditer(r"(?m)^(\w+) AS \($", text)]
    views = {}
    for i, (view, at) in enumerate(starts):
        end = starts[i + 1][1] if i + 1 < len(starts) else len(text)
        views[view] = text[at:end].strip().rstrip(",")
    return views


def reference_query(name: str) -> str:
    """The statement of ``{name}.sql``, with the shared views it uses (and theirs) prepended."""
    body = _strip_comments((_HERE / f"{name}.sql").read_text())
    views = _views()
    needed: list[str] = []

    def need(text: str) -> None:
        for view in views:
            if view not in needed and re.search(rf"\b{view}\b", text):
                need(views[view].split(" AS (", 1)[1])
                needed.append(view)

    need(body)
    if not needed:
        return body
    defs = ",\n".join(views[v] for v in needed)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {defs},\n{body[4:].lstrip()}"
    return f"WITH {defs}\n{body}"


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "lake_views")
