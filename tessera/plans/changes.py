"""What a fresh triage changes in the queue that is in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.triage import triage_requests
from tessera.sources.tables import read_table

KEYS = ["sheet", "request_id"]


def first_places(queue: DataFrame, prefix: str) -> DataFrame:
    """The first row of each request in each sheet: priority and position, named with ``prefix``."""
    rows = queue.filter(F.col("request_id").isNotNull()).groupBy(*KEYS)
    first = rows.agg(F.min(F.struct("position", "seq", "priority")).alias("first"))
    return first.select(
        *KEYS, F.col("first.priority").alias(f"{prefix}_priority"), F.col("first.position").alias(f"{prefix}_position"), F.lit(True).alias(prefix)
    )


def queue_changes(used: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each request of either queue by sheet, and whether it was added, removed, raised, lowered or kept as it is.

    A request is raised if its new priority is the smaller number; one that had
    no priority is raised by getting any.
    """
    both = first_places(used, "old").join(first_places(fresh, "new"), KEYS, "full_outer")
    new, old = F.col("new_priority"), F.col("old_priority")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(new.eqNullSafe(old), "same")
        .when(old.isNull() | (new < old), "raised")
        .otherwise("lowered")
    )
    return both.select(*KEYS, change.alias("change"), "old_priority", "new_priority", "old_position", "new_position")


def queue_refresh_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The queue in use against a fresh triage of the stored export."""
    return queue_changes(read_table(spark, base_dir, "work_queue"), triage_requests(spark, base_dir))
