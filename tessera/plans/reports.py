"""Priority reports and the quota breakdown by reporting segment.

A report holds the three ranked queues plus, for each, a view without
African nationals other than Ethiopians. Views inherit the tiers of their
queue (caps are not recounted) and are renumbered in the inherited order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.rules import SEGMENTS, segment_column
from tessera.operators.ordinal import order_rows
from tessera.operators.stats import count_table
from tessera.plans.triage import (
    GIVEN_DAYS,
    QUEUE_COLUMNS,
    rank_order,
    STATUS_SHEETS,
    TriageConfig,
    as_given,
    load_inputs,
    sheet_tier_stats,
    triage_classified,
    with_african,
)
from tessera.session import write_in_order
from tessera.sources.tables import read_table

VIEW_SUFFIX = " No-Africans"
URGENT_TIERS = (1, 2, 3, 4, 5)


def view_filter() -> Column:
    """Rows kept by the views: not African by the grouping, or exactly 'Ethiopian'."""
    return ~F.col("is_african") | (F.col("nationality") == "Ethiopian")


def report(requests: DataFrame, groups: DataFrame, cfg: TriageConfig, keep: Column | None = None) -> DataFrame:
    """The six report sheets (queues and their views) as one table keyed by sheet and position.

    The three queues are ranked once; the views (and an optional ``keep``
    cut) are numbered from the same frozen order, so they inherit the
    queues' tiers and order without another ranking pass.
    """
    classified = triage_classified(requests, groups, cfg).select(
        *[c for c in QUEUE_COLUMNS if c != "position"], "is_african", GIVEN_DAYS
    )
    ordered = order_rows(classified, rank_order(), ["sheet"])
    view_keep = view_filter() if keep is None else keep & view_filter()
    queues = as_given(ordered.number("position", keep))
    views = as_given(ordered.number("position", view_keep)).withColumn(
        "sheet", F.concat(F.col("sheet"), F.lit(VIEW_SUFFIX))
    )
    return queues.unionByName(views)


def priority_report_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    return report(*load_inputs(spark, base_dir), TriageConfig())


def priority_report_lawp(spark: SparkSession, base_dir: str) -> DataFrame:
    return report(*load_inputs(spark, base_dir), TriageConfig(outcome="lawp"))


def priority_report_non_lawp(spark: SparkSession, base_dir: str) -> DataFrame:
    return report(*load_inputs(spark, base_dir), TriageConfig(outcome="non_lawp"))


def priority_report_top_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-LAWP report cut to the urgent tiers 1 to 5 (tiers from the full run)."""
    return report(*load_inputs(spark, base_dir), TriageConfig(outcome="non_lawp"),
                  keep=F.col("priority").isin(*URGENT_TIERS))


def priority_report_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older report: both MB flags and payment must be 'No', strict status lists plus null,
    and the last-day tier fixed at five days."""
    return report(*load_inputs(spark, base_dir), TriageConfig(legacy=True, payment=None))


def report_tier_stats(spark: SparkSession, base_dir: str, cfg: TriageConfig | None = None) -> DataFrame:
    """Tier statistics of a report's Accepted and Rejected sheets."""
    classified = triage_classified(*load_inputs(spark, base_dir), cfg or TriageConfig(), STATUS_SHEETS)
    return sheet_tier_stats(classified, STATUS_SHEETS)


def write_report(sheets: DataFrame, path: str) -> None:
    """Write report sheets as one Parquet table partitioned by sheet, rows in position order."""
    write_in_order(sheets, path, "sheet", "position")


# --- segments and quota ---------------------------------------------------


def with_segment(queue: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``segment``: the last of the nine reporting rules that holds (null if none)."""
    flagged = with_african(queue, groups)
    seg = segment_column(F.col("priority"), F.col("nationality"), F.col("type"), F.col("is_african"))
    return flagged.withColumn("segment", seg).drop("is_african")


def quota_table(
    rows: DataFrame,
    status_col: str,
    segments: Sequence[str] = SEGMENTS,
    quota: int = 100,
) -> DataFrame:
    """Approved and rejected counts per selected segment, a Total row and the remaining quota."""
    spark = rows.sparkSession
    chosen = [s for s in SEGMENTS if s in set(segments)]
    domain = spark.createDataFrame([(s, i) for i, s in enumerate(chosen)], "segment string, _order int")
    per_segment = count_table(
        rows.filter(F.col("segment").isin(*chosen)), ["segment"],
        {"approved": F.col(status_col) == "Approved", "rejected": F.col(status_col) == "Rejected"},
        domain,
    )
    total = per_segment.agg(
        F.lit("Total").alias("segment"), F.lit(len(chosen)).alias("_order"),
        F.coalesce(F.sum("approved"), F.lit(0)).cast("bigint").alias("approved"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
    table = per_segment.unionByName(total)
    # At most ten rows: a window over the whole table carries Total's rejected to every row.
    total_rejected = F.max(F.when(F.col("segment") == "Total", F.col("rejected"))).over(Window.partitionBy())
    return table.select(
        "segment", "approved", "rejected", (F.col("approved") + F.col("rejected")).alias("total"),
        (F.lit(quota) - total_rejected).cast("bigint").alias("remaining_quota"), "_order",
    ).orderBy("_order").drop("_order")


def combined_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "work_queue").filter(F.col("sheet") == "Combined")


def assign_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting segment of every Combined queue row."""
    groups = read_table(spark, base_dir, "nationality_groups")
    return with_segment(combined_queue(spark, base_dir), groups).select("seq", "segment")


def quota_breakdown(
    spark: SparkSession, base_dir: str, segments: Sequence[str] = SEGMENTS, quota: int = 100
) -> DataFrame:
    """Segment counts of the uploaded Combined queue with a Total row and remaining quota."""
    groups = read_table(spark, base_dir, "nationality_groups")
    rows = with_segment(combined_queue(spark, base_dir), groups)
    return quota_table(rows, "docs_status", segments, quota)


def triage_quota_breakdown(
    spark: SparkSession, base_dir: str, segments: Sequence[str] = SEGMENTS, quota: int = 100
) -> DataFrame:
    """The quota breakdown of a freshly triaged Combined queue, by document class."""
    requests, groups = load_inputs(spark, base_dir)
    classified = triage_classified(requests, groups, TriageConfig(), ("Combined",))
    rows = with_segment(classified.drop("is_african"), groups)
    return quota_table(rows, "docs_class", segments, quota)


def lawp_tier_gender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier statistics of the LAWP report's Accepted and Rejected sheets (caps counted per sheet)."""
    return report_tier_stats(spark, base_dir, TriageConfig(outcome="lawp"))


def non_lawp_tier_gender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier statistics of the non-LAWP report's Accepted and Rejected sheets."""
    return report_tier_stats(spark, base_dir, TriageConfig(outcome="non_lawp"))
