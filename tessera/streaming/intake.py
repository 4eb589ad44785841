"""Daily intake as a stream: requests per export day and document class.

Event time is ``exported_at``. A day closes when an export more than 31 days past
its end has been seen. Rows that arrive later are still added to their day, and
counted apart as well, so that a report on a closed day can be corrected.

Each micro-batch is counted once and its counts are written as a partition of
their own, which a replay after a stop writes again. A day's count is the sum over
all batches, so it doesn't depend on how the stream was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.status import docs_class
from tessera.streaming.common import earlier_batches, job_paths, run_available, table_stream, write_changelog

LATENESS_DAYS = 31


def count_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write the batch's rows per UTC day and document class ('Other' when unclassified), and how many came late."""
    earlier = earlier_batches(batch.sparkSession, table, batch_id)
    seen = earlier.agg(F.max("latest")).first()[0] if earlier else None
    day = utc_date(F.col("exported_at"))
    closed = F.date_add(day, 1 + LATENESS_DAYS).cast("date") <= utc_date(F.lit(seen).cast("timestamp"))
    counts = batch.groupBy(day.alias("day"), F.coalesce(docs_class(F.col("docs_status")), F.lit("Other")).alias("docs_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(closed).alias("late_rows"), F.max("exported_at").alias("latest")
    )
    write_changelog(counts.coalesce(1), table, batch_id)


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per day and class so far, and how many of them came after the day had closed."""
    return spark.read.parquet(table).groupBy("day", "docs_class").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))


def run_intake(source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Process the available part of a request stream and return the current counts."""
    writer = source.select("exported_at", "docs_status").writeStream.foreachBatch(
        lambda batch, batch_id: count_batch(batch, batch_id, table)
    )
    run_available(writer, checkpoint)
    return current_counts(source.sparkSession, table)


def daily_intake_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Run the intake counts over the stored export as a stream and return the current counts."""
    table, checkpoint = job_paths(spark, "daily-intake-stream", out)
    counts = run_intake(table_stream(spark, base_dir, "permit_requests", max_files), table, checkpoint)
    return counts.drop("late_rows")
