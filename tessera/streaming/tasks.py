"""Task snapshot as a stream: flattened task requests appended as responses arrive.

The file sink records every committed batch in its own log, so a restart
after a stop re-runs at most the uncommitted batch and appends no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.tasks import flatten_requests
from tessera.streaming.common import job_paths, run_available, table_stream

STREAM_COLUMNS = ("task_id", "element_index", "request_id", "mb", "move_in_date", "days_count")


def snapshot_stream(docs: DataFrame) -> DataFrame:
    return flatten_requests(docs)


def run_snapshot(source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append the flattened rows of the available task responses and return the table."""
    rows = snapshot_stream(source)
    run_available(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return source.sparkSession.read.parquet(table).select(*STREAM_COLUMNS)


def task_snapshot_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream the stored task responses into an appended snapshot table and return that table."""
    table, checkpoint = job_paths(spark, "task-snapshot-stream", out)
    return run_snapshot(table_stream(spark, base_dir, "task_documents", max_files), table, checkpoint)
