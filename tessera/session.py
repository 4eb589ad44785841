"""Session helpers: reliable checkpointing and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables with at most this many rows are broadcast; anything larger
# falls back to the planner's own join choice (sort-merge or AQE conversion).
BROADCAST_MAX_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is required;
    it is read from the session and only filled in with a local folder when
    unset in local mode (tests and single-machine runs).
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        conf_dir = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used for narrow or costly rows that several later steps read. It cuts the
    lineage, so a lost executor costs a read and not the steps before it.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def write_in_order(rows: DataFrame, path: str, group: str, order: str) -> None:
    """Write ``rows`` partitioned by ``group``; its files, by name, hold them in ``order``.

    Rows are dealt to tasks by ranges of (group, order), so that a large group is
    written by several tasks.
    """
    (
        rows.repartitionByRange(group, order)
        .sortWithinPartitions(group, order)
        .write.mode("overwrite")
        .partitionBy(group)
        .parquet(path)
    )
