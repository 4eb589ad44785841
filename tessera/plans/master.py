"""The request master: one current row per request, kept from successive exports.

The stored table has a partition for each UTC day of exports, with a row for
each request exported that day: its newest row, and when and how often it was
exported. Such rows can be combined in any order, and a day that is merged again
replaces its own partition only. A merge that was stopped is mended by merging
its days again. ``current`` combines the days into one row per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.tasks import flag, parse_body
from tessera.session import scratch_path
from tessera.sources.tables import read_table, table_path
from tessera.sources.uploads import REQUEST_FIELDS

COPIED = ("seq", *(c for c in REQUEST_FIELDS if c != "request_id"))
DAY = "export_day"


def day_states(exports: DataFrame) -> DataFrame:
    """A row per UTC day and request: its newest row, first and last export, and the number of different export times."""
    rows = exports.filter(F.col("request_id").isNotNull())
    # First by export time, so that a request exported very often is counted by many tasks.
    if DAY not in rows.columns:
        rows = rows.withColumn(DAY, utc_date(F.col("exported_at")))
    once = rows.groupBy(DAY, "request_id", "exported_at").agg(F.max_by(F.struct(*COPIED), "seq").alias("newest"))
    by_day = once.groupBy(DAY, "request_id").agg(
        F.max_by("newest", "exported_at").alias("newest"),
        F.min("exported_at").alias("first_exported_at"), F.max("exported_at").alias("last_exported_at"),
        F.count(F.lit(1)).alias("exports"),
    )
    return by_day


def merge_exports(exports: DataFrame, path: str) -> None:
    """Merge ``exports``, which hold whole UTC days, into the master stored at ``path``.

    Days that the master has already are replaced, all others are left alone.
    """
    # Rows are dealt out once, by ranges of day and request: each request's day is then summed up and written where
    # it lies. A day is written by several tasks if it is large.
    rows = exports.withColumn(DAY, utc_date(F.col("exported_at"))).repartitionByRange(DAY, "request_id")
    (
        day_states(rows).sortWithinPartitions(DAY, "request_id")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)
    )


def current(spark: SparkSession, path: str, columns: Sequence[str] = COPIED) -> DataFrame:
    """The master's current row of each request: a copy of its newest exported row, nulls included.

    Only the copied ``columns`` asked for are read and moved between tasks.
    """
    newest = F.max_by(F.struct(*[f"newest.{c}" for c in columns]), F.struct("last_exported_at", "newest.seq"))
    found = spark.read.parquet(path).groupBy("request_id").agg(
        newest.alias("newest"), F.min("first_exported_at").alias("first_exported_at"),
        F.max("last_exported_at").alias("last_exported_at"), F.sum("exports").alias("exports"),
    )
    return found.select("request_id", *[f"newest.{c}" for c in columns], "first_exported_at", "last_exported_at", "exports")


def request_master(spark: SparkSession, base_dir: str, path: str | None = None, columns: Sequence[str] = COPIED) -> DataFrame:
    """Merge the stored export into the master at ``path`` (a fresh one without it) and return the ``columns`` of its current rows."""
    path = path or scratch_path(spark, "request-master")
    merge_exports(spark.read.parquet(table_path(base_dir, "permit_requests")), path)
    return current(spark, path, columns)


def task_flags(tasks: DataFrame) -> DataFrame:
    """The MB flags that the latest stored task gives each request, and when that task was fetched.

    Of tasks fetched at once, the largest id counts, and of several elements in a
    task the last. A number that isn't empty is a Yes.
    """
    each = tasks.select("task_id", "fetched_at", F.posexplode(parse_body(F.col("body"))["requests"]).alias("place", "r"))
    flags = F.struct("fetched_at", flag(F.col("r.mb")).alias("task_mb"), flag(F.col("r.contractMb")).alias("task_contract_mb"))
    latest = F.max_by(flags, F.struct("fetched_at", "task_id", "place"))
    return each.filter(F.col("r.id").isNotNull()).groupBy(F.col("r.id").alias("request_id")).agg(latest.alias("f")).select("request_id", "f.*")


def flag_conflicts(master: DataFrame, tasks: DataFrame, queue: DataFrame) -> DataFrame:
    """Requests whose MB flags in the ``master`` and in the stored ``tasks`` differ, and whether the ``queue`` holds them."""

    def exported(column: str) -> Column:
        return F.when(F.col(column) == "Yes", "Yes").otherwise("No")

    both = master.select(
        "request_id", exported("has_mb").alias("export_mb"), exported("has_contract_mb").alias("export_contract_mb"),
        F.col("last_exported_at").alias("exported_at"),
    ).join(task_flags(tasks), "request_id")
    differ = both.filter((F.col("export_mb") != F.col("task_mb")) | (F.col("export_contract_mb") != F.col("task_contract_mb")))
    queued = queue.select("request_id", F.lit(True).alias("queued")).distinct()
    return differ.join(queued, "request_id", "left").select(
        "request_id", "export_mb", "task_mb", "export_contract_mb", "task_contract_mb", "exported_at", "fetched_at",
        F.coalesce("queued", F.lit(False)).alias("queued"),
    )


def mb_flag_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that a merge would skip or promote by MB flags that the stored tasks contradict."""
    tasks, queue = (read_table(spark, base_dir, t) for t in ("task_documents", "work_queue"))
    return flag_conflicts(request_master(spark, base_dir, columns=("has_mb", "has_contract_mb")), tasks, queue)
