import pytest
from pyspark.sql import functions as F

from tessera.plans import triage


def test_combined_stats_zero_filled(spark, sf001):
    got = triage.combined_tier_stats(spark, sf001).collect()
    assert sorted(r.priority for r in got) == list(range(1, 24))
    queue = triage.triage_requests(spark, sf001).filter(F.col("sheet") == "Combined")
    assert sum(r.total for r in got) == queue.count()


def test_caps_hold_per_sheet(spark, sf01):
    adm = triage.capped_tier_admissions(spark, sf01).collect()
    assert len(adm) == 15
    caps = {6: 80, 7: 60, 8: 70, 10: 60, 11: 40}
    for r in adm:
        assert r.admitted == min(r.qualified, caps[r.tier])
        assert (r.last_admitted_seq is None) == (r.qualified == 0)


def test_ordinal_independent_of_partitioning(spark, sf01):
    a = triage.triage_requests(spark, sf01)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = triage.triage_requests(spark, sf01)
        # As text, since NaN isn't equal to itself.
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
