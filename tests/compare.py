"""Comparing Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row


def plain(v: Any) -> Any:
    """A hashable, comparable form of a cell value."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, Row):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, np.ndarray):
        return tuple(plain(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(plain(x) for x in r) for r in df.collect())


def frame_rows(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False):
        out[tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else plain(x) for x in rec)] += 1
    return out


def assert_same(got: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; extra {sum(extra.values())} e.g. {list(extra)[:limit]}"
    )
