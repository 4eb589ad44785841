"""Sinks and file sources round trip: order, nulls and partitions survive."""

import os
import tempfile

from tessera.plans import reports
from tessera.plans.triage import TriageConfig


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)


def test_report_round_trip_keeps_order(spark, sf001):
    sheets = reports.priority_report_combined(spark, sf001)
    path = _scratch("report")
    reports.write_report(sheets, path)
    back = spark.read.parquet(path)
    assert sorted(back.select("sheet").distinct().toPandas().sheet) == sorted(
        ["Accepted", "Rejected", "Combined", "Accepted No-Africans", "Rejected No-Africans", "Combined No-Africans"]
    )
    one = spark.read.parquet(os.path.join(path, "sheet=Combined")).collect()
    assert [r.position for r in one] == list(range(1, len(one) + 1))
    # As text, since missing day counts are NaN, which equals nothing.
    assert sorted(map(str, back.select(*sheets.columns).collect())) == sorted(map(str, sheets.collect()))


def test_lawp_report_statistics_count_its_sheets(spark, sf001):
    stats = reports.report_tier_stats(spark, sf001, TriageConfig(outcome="lawp")).toPandas()
    sheets = reports.priority_report_lawp(spark, sf001).toPandas()
    for sheet in ("Accepted", "Rejected"):
        part = sheets[sheets.sheet == sheet]
        got = stats[stats.sheet == sheet].set_index("priority")
        assert len(got) == 23
        for tier in range(1, 24):
            rows = part[part.priority == tier]
            assert got.loc[tier, "total"] == len(rows)
            assert got.loc[tier, "males"] == (rows.gender == "Male").sum()
