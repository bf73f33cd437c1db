"""Command line: run the daily batch on a deployment, or write a report.

    python -m adlake daily-run --root s3a://bucket/adlake --day 2026-07-01
    python -m adlake report daily-traffic --tables /data/captured --out /data/reports/traffic

``spark-submit`` passes the cluster settings; ``spark.checkpoint.dir`` must
name shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from adlake.plans import capture_reports, daily_run, metric_reports, quality_reports, traffic_reports
from adlake.plans.lake_jobs import LakePaths, land_raw
from adlake.plans.inputs import raw_rows
from adlake.plans.serving_load import seed_serving
from adlake.sources.tables import read_table

# Reports the command line can write, by name.
REPORTS = {
    "attributed-rows": traffic_reports.attributed_rows,
    "daily-traffic": traffic_reports.traffic_both_sides,
    "daily-traffic-one-sided": traffic_reports.traffic_one_sided,
    "daily-ctr": traffic_reports.clickthrough_by_day,
    "late-arrivals": traffic_reports.late_arrivals,
    "live-ctr": metric_reports.live_clickthrough,
    "ingest-metrics": metric_reports.delivery_ingest_metrics,
    "ingest-alarms": metric_reports.raw_ingest_alarms,
    "stored-alarms": metric_reports.stored_metric_alarms,
    "latency-p95": metric_reports.latency_p95,
    "batch-checks": capture_reports.batch_checks,
    "event-checks": capture_reports.event_checks,
    "capture-results": capture_reports.batch_results,
    "event-schema": capture_reports.event_schema,
    "constraint-violations": quality_reports.lake_constraint_violations,
    "raw-versus-lake": quality_reports.raw_versus_lake,
    "serving-versus-lake": quality_reports.serving_versus_lake,
    "lookups": quality_reports.traffic_lookups,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m adlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="lake load, advertising rebuild, serving and warehouse loads for one day")
    run.add_argument("--root", required=True, help="deployment folder (raw/, lake/, serving/, warehouse/, ...)")
    run.add_argument("--day", required=True, type=dt.date.fromisoformat)
    run.add_argument("--land-from", help="folder of captured tables to land in raw storage first")
    run.add_argument("--seed-serving-from", help="folder holding traffic_store to start the serving table from")
    rep = sub.add_parser("report", help="write one report over a folder of captured tables as Parquet")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adlake {args.command}").getOrCreate()
    if args.command == "daily-run":
        paths = LakePaths(args.root.rstrip("/"))
        if args.land_from:
            for kind in ("impressions", "clicks"):
                land_raw(raw_rows(spark, args.land_from, kind), paths, kind)
        if args.seed_serving_from:
            seed_serving(read_table(spark, args.seed_serving_from, "traffic_store"), paths.serving)
        daily_run.run_day(spark, paths, args.day).show(truncate=False)
    else:
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
