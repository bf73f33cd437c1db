"""Running the library's reference SQL with DuckDB over the captured tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from adlake.plans.sql import reference_query
from tests.compare import frame_rows


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def expected(folder: str, name: str) -> Counter:
    return frame_rows(duck(folder).execute(reference_query(name)).df())
