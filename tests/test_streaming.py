"""Streaming jobs fed in several files, stopped and restarted, against their batch results."""

import os
import tempfile

import pytest

from tessera.functions.status import docs_class
from tessera.plans import triage
from tessera.streaming.tiers import run_tier_stats


def _split(spark, path, order, parts, folder):
    """Write ``path`` as ``parts`` files in ``order`` into ``folder``; returns the file groups."""
    df = spark.read.parquet(path)
    n = df.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    rows = df.orderBy(*order).collect()
    files = []
    for i in range(parts):
        chunk = rows[bounds[i]:bounds[i + 1]]
        if not chunk:
            continue
        target = os.path.join(folder, f"stage-{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(target)
        files.append(target)
    return files


def _feed(files, inbox):
    """Move staged part files into the watched folder, one file per stage."""
    for f in files:
        part = [x for x in os.listdir(f) if x.endswith(".parquet")][0]
        os.rename(os.path.join(f, part), os.path.join(inbox, os.path.basename(f) + ".parquet"))


def test_tier_stats_stream_restarts_without_recount(spark, sf01):
    work = tempfile.mkdtemp(prefix="tier-stream-")
    staged = _split(spark, f"{sf01}/permit_requests.parquet", ["seq"], 4, work)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    groups = spark.read.parquet(f"{sf01}/nationality_groups.parquet")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    schema = spark.read.parquet(f"{sf01}/permit_requests.parquet").schema
    _feed(staged[:2], inbox)
    run_tier_stats(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), groups, state, ckpt)
    _feed(staged[2:], inbox)
    got = run_tier_stats(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), groups, state, ckpt
    )
    want = triage.combined_tier_stats(spark, sf01)
    assert sorted(got.collect()) == sorted(want.collect())
    assert spark.read.parquet(state).select("batch_id").distinct().count() == 4
