"""Exact de-duplication against a persistent index of text digests.

The index is a Spark table with one row per distinct text, bucketed and sorted
by digest. New documents are compared with it by a sort-merge anti-join, for
which the index needs neither a shuffle nor a full sort, and what is new is
appended. All steps are DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored
from tessera.session import scratch_path


def text_digest(text: Column) -> Column:
    """SHA-256 of the unchanged text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def open_index(spark: SparkSession, table: str, location: str, buckets: int) -> DataFrame:
    """The index kept in folder ``location``, empty if there is none yet, as catalog table ``table``.

    ``buckets`` is fixed when the folder is first used; choose it so that one
    bucket of the grown index still fits a task (some hundred MB).
    """
    where = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{where}'"
    )
    return spark.table(table)


def add_documents(docs: DataFrame, table: str, buckets: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Append the texts of ``docs`` that the index lacks, each with the largest id that has it.

    A text that is in the index already keeps its first entry. Empty input
    appends nothing; repeated rows count once. An interrupted append leaves no
    rows behind, so it can be run again.
    """
    spark = docs.sparkSession
    fresh = docs.groupBy(text_digest(F.col(text)).alias("digest")).agg(F.max(doc_id).cast("long").alias("keep_id"))
    known = spark.table(table).select("digest")
    new = fresh.join(known.hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id").repartition(buckets, "digest").write.insertInto(table)
    spark.catalog.refreshTable(table)


def duplicate_groups(docs: DataFrame, table: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document stays for its text, and how many rows have that text.

    All texts must be in the index. Columns: doc_id, keep_id, group_size, kept,
    text_sha256. Only texts held by two or more rows take part in the join, and
    a text that fills a large part of the table is split over tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(F.col(text)).alias("digest"))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("group_size")).where("group_size > 1")
    groups = stored(repeated.join(spark.table(table), "digest"), "text-groups")
    joined = rows.join(groups, "digest", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the documents with equal texts, the one with the largest id stays.

    The corpus is indexed in two loads, the later ids first: their texts are
    then in the index when the earlier ids are compared with it.
    """
    docs = documents(spark, sf_dir).select("doc_id", "text")
    table = f"text_digests_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    open_index(spark, table, scratch_path(spark, "text-digests"), buckets)
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is not None:
        middle = (low + high) // 2
        add_documents(docs.where(F.col("doc_id") > middle), table, buckets)
        add_documents(docs.where(F.col("doc_id") <= middle), table, buckets)
    return duplicate_groups(docs, table)
