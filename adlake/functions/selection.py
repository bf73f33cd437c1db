"""Selecting rows without a filter the optimizer would push below an expensive projection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_where(condition: Column, row: Column) -> Column:
    """A generator input holding ``row`` once when ``condition`` holds, else nothing.

    Use as ``df.select(F.inline(rows_where(cond, F.struct(...))))``.  A filter
    on a column computed by an expensive expression (a JSON parse, a time
    reading) is pushed below the projection that computes it, and the
    expression is then evaluated again inside the filter; dropping rows
    through a generator keeps one evaluation.
    """
    return F.when(F.coalesce(condition, F.lit(False)), F.array(row))
