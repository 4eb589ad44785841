"""Command-line runner: run one job over a folder of stored tables and write its result.

    python -m tessera.jobs triage_requests /data/exports/2024-06-01 /data/out/queues

The result is written as Parquet (``--format csv`` for a CSV folder with a
header). Set ``spark.checkpoint.dir`` to shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.plans import dealing, matching, merge, pipelines, reports, status, tasks, triage
from tessera.session import write_in_order
from tessera.sources import desk, uploads

JOBS = {
    "triage_requests": triage.triage_requests,
    "combined_tier_stats": triage.combined_tier_stats,
    "triage_seeded_caps": triage.triage_seeded_caps,
    "tier_gender_stats": triage.tier_gender_stats,
    "priority_report_combined": reports.priority_report_combined,
    "priority_report_lawp": reports.priority_report_lawp,
    "priority_report_non_lawp": reports.priority_report_non_lawp,
    "priority_report_top_tiers": reports.priority_report_top_tiers,
    "quota_breakdown": reports.quota_breakdown,
    "merge_escalations": merge.merge_escalations,
    "distribute_quota": dealing.distribute_quota,
    "distribute_links": dealing.distribute_links,
    "distribute_replacements": matching.distribute_replacements,
    "triage_then_distribute": pipelines.triage_then_distribute,
    "triage_then_replacements": pipelines.triage_then_replacements,
    "triage_uploaded_exports": pipelines.triage_uploaded_exports,
    "ingest_request_files": uploads.ingest_request_files,
    "ingest_queue_files": desk.ingest_queue_files,
    "ingest_link_files": desk.ingest_link_files,
    "task_snapshot": tasks.task_snapshot,
    "status_lookup": status.status_lookup,
}

# Results written partitioned by their first column here, each part in the order of the second.
SORTED_BY = {
    "triage_requests": ("sheet", "position"),
    "triage_seeded_caps": ("sheet", "position"),
    "priority_report_combined": ("sheet", "position"),
    "priority_report_lawp": ("sheet", "position"),
    "priority_report_non_lawp": ("sheet", "position"),
    "priority_report_top_tiers": ("sheet", "position"),
    "merge_escalations": ("sheet", "position"),
    "distribute_quota": ("worker_name", "worker_position"),
    "distribute_links": ("worker_name", "worker_position"),
    "distribute_replacements": ("worker_name", "worker_position"),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a tessera job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "parquet" and args.job in SORTED_BY:
        write_in_order(result, args.output, *SORTED_BY[args.job])
    elif args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
