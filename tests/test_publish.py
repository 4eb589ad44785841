"""Publishing dealt rows per destination: replacement, untouched destinations, reruns, summary file."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.plans import dealing


def _roster(spark, selected):
    rows = [(i, f"w{i}", f"dest{i}", i in selected) for i in range(1, 5)]
    return spark.createDataFrame(rows, "seq long, worker_name string, link string, selected boolean")


def test_publish_replaces_selected_and_keeps_others(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    rows = spark.range(1, 8).select(F.col("id").alias("seq"), (F.col("id") % 2).cast("int").alias("priority"))

    def run(selected, n_rows):
        workers, n = dealing.checked_workers(_roster(spark, selected))
        dealt = dealing.deal_by_first_seen_priority(rows.limit(n_rows), workers, n)
        return dealing.publish(dealt.select("worker_index", "worker_name", "dest_id", "worker_position",
                                            "seq", "priority"), workers, root)

    first = run({1, 2, 3}, 7).collect()
    assert all(r.success for r in first) and sum(r.rows_written for r in first) == 7
    # dest4 has never been published; dest3 must be cleared when it receives nothing.
    second = run({1, 3}, 1).collect()
    assert {(r.dest_id, r.rows_written, r.success) for r in second} == {("dest1", 1, True), ("dest3", 0, True)}
    stored = spark.read.parquet(root).groupBy("dest_id").count().collect()
    assert {r.dest_id: r["count"] for r in stored} == {"dest1": 1, "dest2": 2}
    again = run({1, 3}, 1).collect()
    assert sorted(again) == sorted(second)


def test_worker_summary_file(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="summary-"), "summary")
    load = spark.createDataFrame([(2, "b", 0), (1, "a", 5)], "worker_index int, worker_name string, rows long")
    dealing.write_worker_summary(load, out)
    part = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(part) == 1
    with open(os.path.join(out, part[0])) as fh:
        assert fh.read().splitlines() == ["worker_name,rows", "a,5", "b,0"]


def test_roster_checks(spark):
    import pytest

    with pytest.raises(dealing.DealingError, match="no worker"):
        dealing.checked_workers(_roster(spark, set()))
    dup = spark.createDataFrame([(1, "same", "x1", True), (2, "same", "x2", True)],
                                "seq long, worker_name string, link string, selected boolean")
    with pytest.raises(dealing.DealingError, match="share a name"):
        dealing.checked_workers(dup)


def test_write_by_worker_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="by-worker-"), "dealt")
    dealt = spark.createDataFrame(
        [("PC_1", 1, 10), ("PC_2", 1, 11), ("PC_1", 2, 12)], "worker_name string, worker_position long, seq long"
    )
    dealing.write_by_worker(dealt, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("worker_name=")) == ["worker_name=PC_1", "worker_name=PC_2"]
    back = spark.read.parquet(os.path.join(out, "worker_name=PC_1")).orderBy("worker_position").collect()
    assert [r.seq for r in back] == [10, 12]


def test_publish_links_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="links-")
    manifest = dealing.publish_links(spark, sf001, root).collect()
    dealt = dealing.distribute_links(spark, sf001)
    assert sum(r.rows_written for r in manifest) == dealt.count()
    assert all(r.success for r in manifest if r.dest_id is not None and r.dest_id.replace("-", "").replace("_", "").isalnum())
    stored = spark.read.parquet(root)
    assert set(stored.columns) >= {"link", "status", "worker_position", "dest_id"}
