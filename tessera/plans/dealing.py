"""Dealing queues and links round-robin to workers, and publishing the results.

Workers come from the roster: rows marked selected (null is not) with a
usable link, numbered in roster order. The roster is a small lookup table;
it is validated on the driver (no workers, repeated names) and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import destination_id, destination_id_or_link, has_visible_char
from tessera.operators.deal import deal, first_seen_order, numbered_names
from tessera.operators.ordinal import rising, with_ordinal
from tessera.operators.stats import count_table
from tessera.session import is_small, scratch_path, write_in_order
from tessera.sources.tables import read_table

# Rosters are lookup tables of people; a larger one is treated as an input error.
MAX_WORKERS = 10_000

WORKER_COLUMNS = ("worker_index", "worker_name", "dest_id")


class DealingError(ValueError):
    """Raised when a dealing job cannot run: no workers, repeated names, missing columns."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Fail, naming every missing column, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise DealingError(f"{what} is missing required columns: {', '.join(missing)}")


def selected_workers(roster: DataFrame, links_as_ids: bool = False) -> DataFrame:
    """Selected roster rows with a non-blank link, numbered 1.. by seq, with destination ids.

    ``duplicate_name`` flags names shared by several selected workers. The
    roster is a lookup list of people (jobs that deal to it reject rosters of
    more than ``MAX_WORKERS`` rows), so it is numbered with a plain window.
    """
    dest = destination_id_or_link if links_as_ids else destination_id
    kept = roster.filter(F.coalesce(F.col("selected"), F.lit(False)) & has_visible_char(F.col("link")))
    numbered = kept.withColumn("worker_index", F.row_number().over(Window.orderBy("seq")).cast("int"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("worker_name")) > 1
    return numbered.select(
        "worker_index", "seq", "worker_name", dest(F.col("link")).alias("dest_id"), dup.alias("duplicate_name")
    )


def checked_workers(roster: DataFrame, links_as_ids: bool = False) -> tuple[DataFrame, int]:
    """The selected workers as a broadcastable table and their count; fails on bad rosters."""
    if not is_small(roster, MAX_WORKERS):
        raise DealingError(f"roster has more than {MAX_WORKERS} rows")
    rows = selected_workers(roster, links_as_ids).collect()
    if not rows:
        raise DealingError("no worker is selected")
    dups = sorted({r.worker_name for r in rows if r.duplicate_name})
    if dups:
        raise DealingError(f"selected workers share a name: {', '.join(map(str, dups))}")
    workers = roster.sparkSession.createDataFrame(
        [(r.worker_index, r.worker_name, r.dest_id) for r in rows],
        "worker_index int, worker_name string, dest_id string",
    )
    return F.broadcast(workers), len(rows)


def select_workers(spark: SparkSession, base_dir: str) -> DataFrame:
    return selected_workers(read_table(spark, base_dir, "worker_roster"))


def extract_destination_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Destination id of every roster link: a bare id, or the token after '/d/' in a URL."""
    roster = read_table(spark, base_dir, "worker_roster")
    return roster.select(
        "seq", destination_id(F.col("link")).alias("dest_id"),
        destination_id_or_link(F.col("link")).alias("dest_id_or_link"),
    )


# --- queue dealing ----------------------------------------------------------


def queue_rows_with_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue rows that have both a request id and a name (blank names are kept)."""
    q = read_table(spark, base_dir, "work_queue")
    return q.filter(F.col("request_id").isNotNull() & F.col("name").isNotNull()).select(
        "seq", "sheet", "request_id", "name"
    )


def deal_by_first_seen_priority(rows: DataFrame, workers: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """Deal ``rows`` grouped by priority in order of first appearance, ``order`` within groups."""
    grouped = first_seen_order(rows, "priority", order, "_first_seen")
    dealt = deal(grouped, [F.col("_first_seen"), F.col(order)], n).drop("_first_seen")
    return dealt.join(workers, "worker_index")


def quota_dealing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Dealt Combined queue rows, the selected workers and their count."""
    queue = read_table(spark, base_dir, "work_queue")
    require_columns(queue, ("request_id", "name", "nationality", "priority"), "queue")
    workers, n = checked_workers(read_table(spark, base_dir, "worker_roster"))
    rows = queue.filter(
        (F.col("sheet") == "Combined") & F.col("request_id").isNotNull() & F.col("name").isNotNull()
        & F.col("priority").isNotNull()
    )
    return deal_by_first_seen_priority(rows, workers, n), workers, n


def distribute_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Combined queue dealt to the selected workers, priority groups in order of first appearance."""
    dealt, _, _ = quota_dealing(spark, base_dir)
    return dealt.select(
        "worker_index", "worker_name", "dest_id", "worker_position", "priority", "request_id", "name",
        "nationality",
    )


def load_per_worker(dealt: DataFrame, workers: DataFrame) -> DataFrame:
    """Rows dealt per selected worker, idle workers with 0."""
    return count_table(dealt, ["worker_index"], {"rows": None}, workers.select("worker_index", "worker_name"))


def worker_load(spark: SparkSession, base_dir: str) -> DataFrame:
    dealt, workers, _ = quota_dealing(spark, base_dir)
    return load_per_worker(dealt, workers)


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rows dealt, number of selected workers and mean rows per worker."""
    dealt, _, n = quota_dealing(spark, base_dir)
    return dealt.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.lit(n).cast("int").alias("workers"),
        (F.col("total_rows") / F.lit(n)).cast("double").alias("mean_per_worker"),
    )


def assigned_priority_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    dealt, _, _ = quota_dealing(spark, base_dir)
    return dealt.groupBy("priority").agg(F.count(F.lit(1)).alias("rows")).orderBy("priority")


def distribute_quota_legacy(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Older dealing: sort by priority (nulls last, then seq) and deal to 'PC_1'..'PC_n'."""
    queue = read_table(spark, base_dir, "work_queue")
    rows = queue.filter(
        (F.col("sheet") == "Combined") & F.col("request_id").isNotNull() & F.col("name").isNotNull()
    )
    dealt = deal(rows, [*rising("priority"), F.col("seq")], n, "_idx")
    return dealt.select(
        numbered_names("_idx").alias("worker_name"), "worker_position", "priority", "request_id", "name",
        "type", "gender", "priority_name",
    )


# --- links ------------------------------------------------------------------


def kept_links(links: DataFrame) -> DataFrame:
    """Non-blank links, untrimmed, numbered 1.. by seq; repeats stay."""
    kept = links.filter(has_visible_char(F.col("link")))
    return with_ordinal(kept, [F.col("seq")], (), "ordinal").select("seq", "ordinal", "link")


def clean_login_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_links(read_table(spark, base_dir, "login_links"))


def deal_round_robin(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Kept links dealt in order to workers 'PC_1'..'PC_n'."""
    links = kept_links(read_table(spark, base_dir, "login_links"))
    k = F.col("ordinal") - 1
    return links.select(
        "seq",
        F.concat(F.lit("PC_"), (F.pmod(k, F.lit(n)) + 1).cast("string")).alias("worker_name"),
        (F.floor(k / n) + 1).cast("bigint").alias("worker_position"),
        "link",
    )


def distribute_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept links dealt round-robin to the selected workers; status starts empty."""
    workers, n = checked_workers(read_table(spark, base_dir, "worker_roster"), links_as_ids=True)
    links = kept_links(read_table(spark, base_dir, "login_links"))
    k = F.col("ordinal") - 1
    dealt = links.withColumns(
        {"worker_index": (F.pmod(k, F.lit(n)) + 1).cast("int"),
         "worker_position": (F.floor(k / n) + 1).cast("bigint")}
    )
    return dealt.join(workers, "worker_index").select(
        "worker_index", "worker_name", "dest_id", "worker_position", "link", F.lit("").alias("status")
    )


# --- publishing -------------------------------------------------------------


def folder_name(dest_id: Column) -> Column:
    """A destination id as a folder name: plain ids as they are, other characters as ~ and their hex codes."""
    return F.replace(F.replace(F.url_encode(dest_id), F.lit("*"), F.lit("%2A")), F.lit("%"), F.lit("~"))


def publish(dealt: DataFrame, workers: DataFrame, root: str) -> DataFrame:
    """Replace each selected worker's destination ``root/dest_id=<id>`` with its dealt rows.

    Destinations of other workers are left as they are. Selected workers with
    no rows get an empty destination. The dealing is deterministic and each
    destination is replaced whole, so a rerun after a stop converges to the
    same contents. Returns the manifest: rows written per worker and whether
    its destination now holds exactly those rows.
    """
    spark = dealt.sparkSession
    usable = F.col("dest_id").isNotNull()
    payload = dealt.filter(usable).drop("worker_name").withColumn("dest_id", folder_name(F.col("dest_id")))
    (
        payload.repartitionByRange("dest_id", "worker_position")
        .sortWithinPartitions("dest_id", "worker_position")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dest_id")
        .parquet(root)
    )
    expected = load_per_worker(dealt, workers).join(workers.select("worker_index", "dest_id"), "worker_index")
    expected = expected.withColumn("folder", folder_name(F.col("dest_id")))
    targets = expected.filter(usable).select("folder", "rows").collect()
    empty = spark.createDataFrame([], payload.drop("dest_id").schema)
    for t in targets:
        if t.rows == 0:
            empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/dest_id={t.folder}")
    found = (
        spark.read.schema(payload.schema).option("basePath", root)
        .parquet(*[f"{root.rstrip('/')}/dest_id={t.folder}" for t in targets])
        .groupBy(F.col("dest_id").alias("folder"))
        .agg(F.count(F.lit(1)).alias("_found"))
        if targets else spark.createDataFrame([], "folder string, _found bigint")
    )
    manifest = expected.join(found, "folder", "left")
    return manifest.select(
        "worker_index", "worker_name", "dest_id", F.col("rows").alias("rows_written"),
        (usable & (F.coalesce("_found", F.lit(0)) == F.col("rows"))).alias("success"),
    )


def publish_worker_sheets(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Deal the Combined queue as :func:`distribute_quota` and publish it per destination."""
    dealt, workers, _ = quota_dealing(spark, base_dir)
    rows = dealt.select(
        "worker_index", "worker_name", "dest_id", "worker_position", "priority", "request_id", "name",
        "nationality",
    )
    return publish(rows, workers, root or scratch_path(spark, "worker-sheets"))


def publish_links(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Deal the login links as :func:`distribute_links` and publish them per destination."""
    workers, _ = checked_workers(read_table(spark, base_dir, "worker_roster"), links_as_ids=True)
    dealt = distribute_links(spark, base_dir)
    return publish(dealt, workers, root or scratch_path(spark, "link-sheets"))


def write_by_worker(dealt: DataFrame, path: str, worker: str = "worker_name") -> None:
    """Write dealt rows as one partition per worker, each in worker_position order."""
    write_in_order(dealt, path, worker, "worker_position")


def write_worker_summary(load: DataFrame, path: str) -> None:
    """Write ``worker_name,rows`` as one CSV file with a header, in worker order."""
    load.orderBy("worker_index").select("worker_name", "rows").coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(path)


def worker_summary_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Per-worker row counts of the quota dealing, written as a small CSV summary."""
    dealt, workers, _ = quota_dealing(spark, base_dir)
    load = load_per_worker(dealt, workers)
    write_worker_summary(load, path or scratch_path(spark, "worker-summary"))
    return load.select("worker_name", "rows")
