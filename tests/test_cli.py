"""The command line writes the same rows as the report it names."""

from __future__ import annotations

import tempfile

from adlake.__main__ import main
from adlake.plans import traffic_reports
from tests.compare import assert_same, rows_of


def test_report_command(spark, sf001):
    out = tempfile.mkdtemp(prefix="adlake-cli-") + "/traffic"
    main(["report", "daily-traffic", "--tables", sf001, "--out", out])
    assert_same(rows_of(spark.read.parquet(out)), rows_of(traffic_reports.traffic_both_sides(spark, sf001)))
