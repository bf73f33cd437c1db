"""Warehouse loads read only what they need; repairs compare single rows only where a minute differs."""

from __future__ import annotations

import datetime as dt

import pytest
from adlake.plans.warehouse_repair import compare_days

COLUMNS = "impression_id string, ad_id string, occurred_at timestamp"


def test_days_are_compared_row_by_row_where_minutes_differ(spark):
    d1, d2 = dt.date(2026, 6, 28), dt.date(2026, 6, 29)
    at = lambda d, h: dt.datetime.combine(d, dt.time(h))
    # Made-up rows: a is equal, b is missing, c stands twice, m also stands under the day before it.
    a, b, c, m = ("a", "A", at(d1, 1)), ("b", "A", at(d1, 2)), ("c", "A", at(d1, 3)), ("m", "A", at(d2, 0))
    schema = f"{COLUMNS}, load_day date, day date"
    stored = spark.createDataFrame([(*a, d1, d1), (*c, d1, d1), (*c, d1, d1), (*m, d2, d2), (*m, d1, d2)], schema)
    wanted = spark.createDataFrame([(*a, d1, d1), (*b, d1, d1), (*c, d1, d1), (*m, d2, d2)], schema)
    assert sorted(tuple(r) for r in compare_days(stored, wanted, "occurred_at").collect()) == [(d1, 3, 1, 1, 3, True), (d2, 2, 0, 1, 1, False)]
    assert [tuple(r) for r in compare_days(wanted, wanted, "occurred_at").where(f"day = '{d1}'").collect()] == [(d1, 3, 0, 0, 3, False)]
