"""Worked examples of the rules on small made-up rows, including odd values."""

import pytest
from pyspark.sql import functions as F
from tessera.functions.status import docs_class, strict_status_class
from tessera.functions.text import  ustrip
from tessera.plans.dealing import deal_by_first_seen_priority
from tessera.plans.triage import TriageConfig, triage_queue

REQUEST_SCHEMA = (
    "seq long, request_id long, name string, nationality string, type string, gender string, "
    "client_note string, flight_days double, days_waiting double, days_to_leave double, status string, "
    "live_out string, stage string, outcome string, attested_gcc string, mfa string, gcc string, "
    "docs_status string, payment_added string, has_mb string, has_contract_mb string"
)
FIELDS = [f.split()[0] for f in REQUEST_SCHEMA.split(", ")]


def requests(spark, rows):
    """Made-up request rows: CC, unpaid, approved, matching no rule unless overridden."""
    base = dict(type="CC", gender="Female", docs_status="Approved", payment_added="No",
                has_mb="No", has_contract_mb="No")
    out = []
    for i, r in enumerate(rows, 1):
        rec = {**base, "seq": i, "request_id": 100 + i, "name": f"person {i}", **r}
        for k in ("flight_days", "days_waiting", "days_to_leave"):
            if isinstance(rec.get(k), int):
                rec[k] = float(rec[k])
        out.append(tuple(rec.get(f) for f in FIELDS))
    return spark.createDataFrame(out, REQUEST_SCHEMA)


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame(
        [("Ethiopian", "African"), ("Kenyan", "African"), ("Filipina", "Asian")], "nationality string, grp string"
    )


def tiers(spark, groups, rows, caps=None, sheet="Combined"):
    df = requests(spark, rows)
    q = triage_queue(df, groups, TriageConfig(caps=caps or {}))
    return [r.priority for r in q.filter(F.col("sheet") == sheet).orderBy("seq").collect()]


def test_flight_day_boundaries(spark, groups):
    days = [2, 3, 4, 7, 8, 14, 15, None, float("nan")]
    got = tiers(spark, groups, [dict(nationality="Filipina", flight_days=d) for d in days])
    assert got == [23, 3, 12, 12, 17, 17, 23, 23, 23]


def test_cap_place_used_by_a_better_tier(spark, groups):
    landed = dict(nationality="Filipina", status="LANDED_IN_DUBAI", live_out="No")
    got = tiers(spark, groups, [dict(landed, days_to_leave=1), landed, landed], caps={6: 2})
    assert got == [5, 6, 14]


def test_one_row_counts_against_two_caps(spark, groups):
    eth = dict(nationality="Ethiopian", status="LANDED_IN_DUBAI", live_out="No")
    assert tiers(spark, groups, [eth, eth, eth], caps={7: 1, 8: 2}) == [7, 8, 14]


def test_caps_count_per_sheet(spark, groups):
    landed = dict(nationality="Filipina", status="LANDED_IN_DUBAI", live_out="No")
    rows = [dict(landed), dict(landed, docs_status="Rejected")]
    assert tiers(spark, groups, rows, {6: 1}, "Accepted") == [6]
    assert tiers(spark, groups, rows, {6: 1}, "Rejected") == [6]
    assert tiers(spark, groups, rows, {6: 1}, "Combined") == [6, 14]


def test_status_lists(spark):
    df = spark.createDataFrame([(None,), ("Approved ",), ("Pending",), (" ",), ("  ",)], "s string")
    got = df.select(docs_class(F.col("s")).alias("a"), strict_status_class(F.col("s")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [
        ("Rejected", None), ("Approved", None), (None, None), ("Rejected", "Rejected"), (None, None)
    ]


def test_grouped_dealing_by_first_appearance(spark):
    rows = spark.createDataFrame([(1, 3), (2, 1), (3, 3), (4, None), (5, 1)], "seq long, priority int")
    rows = rows.filter(F.col("priority").isNotNull())
    workers = spark.createDataFrame([(1, "w1", "a"), (2, "w2", "b")], "worker_index int, worker_name string, dest_id string")
    got = deal_by_first_seen_priority(rows, workers, 2).collect()
    assert sorted((r.worker_index, r.worker_position, r.seq) for r in got) == [
        (1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 5)
    ]


def _queue(spark):
    rows = [("Accepted", 1, 1, "A", 1), ("Accepted", 2, 2, "B", 3), ("Accepted", 3, 3, "C", 3),
            ("Accepted", 4, 4, "D", 5), ("Rejected", 5, 1, "R", 2)]
    return spark.createDataFrame(
        [(seq, s, pos, 1000 + ord(rid), p, f"old {p}", rid, "Filipina", "CC", "Female", 1.0, None)
         for s, seq, pos, rid, p in [(a, b, c, d, e) for a, b, c, d, e in rows]],
        "seq long, sheet string, position long, request_id long, priority int, priority_name string, "
        "name string, nationality string, type string, gender string, days_waiting double, docs_status string",
    )


def _master(spark, ids):
    return spark.createDataFrame(
        [(i, 1000 + ord(r), "MV", "Male", "Approved", "No", None) for i, r in enumerate(ids, 1)],
        "seq long, request_id long, type string, gender string, docs_status string, has_mb string, "
        "has_contract_mb string",
    )


def _escalate(spark, ids):
    return spark.createDataFrame(
        [(i, 1000 + ord(r), f"esc {r}", "Filipina") for i, r in enumerate(ids, 1)],
        "seq long, request_id long, name string, nationality string",
    )


def test_unicode_strip(spark):
    # Made-up typed-in lines with tab, carriage return and ideographic space.
    df = spark.createDataFrame([("\tMB1\r",), ("　MB2　",), ("  ",)], "s string")
    assert [r.t for r in df.select(ustrip(F.col("s")).alias("t")).collect()] == ["MB1", "MB2", ""]


def test_outcome_filter_can_reach_combined(spark, groups):
    rows = [dict(outcome="LAWP"), dict(outcome=None), dict(outcome="LAWP ")]
    df = requests(spark, rows)
    kept = triage_queue(df, groups, TriageConfig(outcome="lawp")).filter(F.col("sheet") == "Combined")
    assert kept.count() == 3
    only = triage_queue(df, groups, TriageConfig(outcome="lawp", outcome_in_combined=True))
    assert sorted((r.sheet, r.seq) for r in only.collect()) == [("Accepted", 1), ("Combined", 1)]
