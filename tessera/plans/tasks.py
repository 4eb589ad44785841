"""Task snapshot: flatten stored task responses into the request snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.tasks import flatten_requests, summarize_tasks
from tessera.sources.tables import read_table


def task_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text row per request element of every stored task response."""
    return flatten_requests(read_table(spark, base_dir, "task_documents"))


def parse_task_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored response: task name and request counts."""
    return summarize_tasks(read_table(spark, base_dir, "task_documents"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Replace the snapshot table as a whole."""
    snapshot.write.mode("overwrite").parquet(path)
