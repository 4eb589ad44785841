"""Profiles of the request export: status classes, first rows and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.status import docs_class, strict_status_class
from tessera.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; keeps estimates
# well inside a 5% error at any group size.
DISTINCT_RSD = 0.01
# Rank-error accuracy of the quantile sketch (relative error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def normalize_docs_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved or Rejected per request (null counts as rejected); other spellings dropped."""
    df = read_table(spark, base_dir, "permit_requests")
    return df.select("seq", docs_class(F.col("docs_status")).alias("docs_class")).filter(
        F.col("docs_class").isNotNull()
    )


def classify_status_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, Rejected or null per request under the narrower lists."""
    df = read_table(spark, base_dir, "permit_requests")
    return df.select("seq", strict_status_class(F.col("docs_status")).alias("status_class"))


def approx_distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct request ids per nationality (null is its own group)."""
    df = read_table(spark, base_dir, "permit_requests")
    return df.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("request_id", DISTINCT_RSD).cast("double").alias("distinct_ids"),
    )


def approx_waiting_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days waiting per priority in the Combined sheet."""
    q = read_table(spark, base_dir, "work_queue")
    rows = q.filter(
        (F.col("sheet") == "Combined") & F.col("priority").isNotNull() & F.col("days_waiting").isNotNull()
    )
    pct = F.percentile_approx("days_waiting", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("priority").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p")).select(
        "priority", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")
    )
