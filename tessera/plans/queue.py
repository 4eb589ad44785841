"""Uploaded queue sheets: re-ranking and per-sheet limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordinal import falling, rising, top_n_per_group, with_ordinal
from tessera.sources.tables import read_table


def rank_sheets_by_priority(queue: DataFrame, name: str = "rank") -> DataFrame:
    """Number each sheet by priority (nulls last), longest waiting (nulls last), then seq."""
    order = [*rising("priority"), *falling("days_waiting"), F.col("seq")]
    return with_ordinal(queue, order, ["sheet"], name)


def rank_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = rank_sheets_by_priority(read_table(spark, base_dir, "work_queue"))
    return ranked.select("sheet", "rank", "seq", "priority", "days_waiting")


def first_rows_per_sheet(queue: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` rows with the smallest position in each sheet; null or 0 keeps every row."""
    if not n:
        return queue
    return top_n_per_group(queue, [F.col("position")], ["sheet"], int(n), "_rank").drop("_rank")


def limit_per_sheet(spark: SparkSession, base_dir: str, n: int | None = 100) -> DataFrame:
    kept = first_rows_per_sheet(read_table(spark, base_dir, "work_queue"), n)
    return kept.select("sheet", "position", "seq", "request_id", "priority")
