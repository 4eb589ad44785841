"""Combined-queue tier counts kept current while the request export streams in input order.

The capped tiers spend their places in seq order across micro-batches, so
each batch is classified with the places already used as seeds. The places
used and the tier counts after every batch are written as that batch's state
(partition ``batch_id``, rewritten whole on replay); a batch reads the state
of the latest earlier batch. With Spark's checkpoint this makes a restart
resume without recounting any batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rules import ALL_TIERS, DEFAULT_TIER
from tessera.operators.classify import capped_admissions, classify
from tessera.plans.triage import TriageConfig, scoped_requests, tier_domain, tier_stats
from tessera.session import materialize
from tessera.sources.tables import read_table
from tessera.streaming.common import earlier_batches, job_paths, run_available, table_stream

STAT_COLUMNS = ("males", "females", "total")


def _previous_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    earlier = earlier_batches(spark, state_path, batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0] if earlier else None
    return None if last is None else earlier.filter(F.col("batch_id") == last).drop("batch_id")


def apply_batch(batch: DataFrame, batch_id: int, groups: DataFrame, state_path: str,
                cfg: TriageConfig) -> None:
    """Classify one micro-batch with the carried cap counters and write the new state."""
    spark = batch.sparkSession
    rules = cfg.rules()
    previous = _previous_state(spark, state_path, batch_id)
    seeds = {}
    prior_stats = {t: (0, 0, 0) for t in ALL_TIERS}
    if previous is not None:
        for r in previous.collect():
            prior_stats[r.priority] = (r.males, r.females, r.total)
            if r.used is not None:
                seeds[r.priority] = r.used
    # Written once: the caps and the counts both read these rows, and the batch is read from its source only here.
    scoped = materialize(scoped_requests(batch, groups, cfg).filter(F.col("sheet") == "Combined"))
    classified = classify(scoped, rules, DEFAULT_TIER, "seq", ["sheet"], seeds)
    stats = {r.priority: (r.males, r.females, r.total) for r in tier_stats(classified).collect()}
    admitted = {r.tier: r.admitted for r in capped_admissions(scoped, rules, "seq", ["sheet"], seeds).collect()}
    rows = []
    for t in ALL_TIERS:
        add = stats.get(t, (0, 0, 0))
        total = tuple(int(a) + int(b) for a, b in zip(prior_stats[t], add))
        used = None
        if any(r.tier == t and r.cap is not None for r in rules):
            used = int(seeds.get(t, 0)) + int(admitted.get(t, 0))
        rows.append((t, *total, used, batch_id))
    state = spark.createDataFrame(
        rows, "priority int, males bigint, females bigint, total bigint, used bigint, batch_id bigint"
    )
    state.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(state_path)


def current_stats(spark: SparkSession, state_path: str) -> DataFrame:
    """Tier counts after the latest completed batch (all 23 tiers)."""
    state = spark.read.parquet(state_path)
    last = state.agg(F.max("batch_id").alias("_last"))
    latest = state.join(F.broadcast(last), state["batch_id"] == last["_last"]).select(
        "priority", *STAT_COLUMNS
    )
    domain = tier_domain(spark, None)
    return domain.join(F.broadcast(latest), "priority", "left").select(
        "priority", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in STAT_COLUMNS]
    )


def run_tier_stats(source: DataFrame, groups: DataFrame, state_path: str, checkpoint: str,
                   cfg: TriageConfig | None = None) -> DataFrame:
    """Process the available part of a request stream (in seq order) and return the counts."""
    cfg = cfg or TriageConfig()
    writer = source.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(batch, batch_id, groups, state_path, cfg)
    )
    run_available(writer, checkpoint)
    return current_stats(source.sparkSession, state_path)


def combined_tier_stats_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Stream the request export in input order and return the Combined tier counts."""
    state_path, checkpoint = job_paths(spark, "combined-tier-stats-stream", out)
    groups = read_table(spark, base_dir, "nationality_groups")
    source = table_stream(spark, base_dir, "permit_requests", max_files)
    return run_tier_stats(source, groups, state_path, checkpoint)
