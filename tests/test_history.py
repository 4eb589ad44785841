"""Request histories and daily backlogs against plain recounts of the exports."""

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.plans import history, master, triage
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def exports(spark, sf001):
    """Stored requests dealt to few ids and nine days, two of them without exports; some rows stand twice."""
    pick, start = random.Random(3), datetime(2024, 3, 1, 20)
    stored = spark.read.parquet(f"{sf001}/permit_requests.parquet").limit(400)
    hours = [h for h in range(200) if not 50 <= h < 100]
    rows = [r.asDict() | {"request_id": pick.choice([None, *range(150)]), "exported_at": start + timedelta(hours=pick.choice(hours))} for r in stored.collect()]
    rows += [r | {"seq": r["seq"] + 10**6} for r in rows[:50]]
    return spark.createDataFrame(rows, stored.schema)


def periods(rows):
    found, newest = [], defaultdict(dict)
    for r in sorted(rows, key=lambda r: r.seq):
        if r.request_id is not None:
            newest[r.request_id][r.exported_at] = tuple(r[c] for c in history.STATE)
    for request, states in newest.items():
        mine = []
        for at, state in sorted(states.items()):
            if not mine or mine[-1][-1] != state:
                mine.append([request, len(mine) + 1, at, None, 0, state])
                if len(mine) > 1:
                    mine[-2][3] = at
            mine[-1][4] += 1
        found += [(*m[:5], *m[5]) for m in mine]
    return sorted(found, key=lambda p: p[:2])


@pytest.mark.parametrize("ranges", [None, 7])
def test_periods_equal_a_plain_walk(spark, exports, ranges):
    few = exports.withColumn("request_id", F.col("request_id") % 5)
    few = few.withColumns({c: F.when(F.col("seq") % 3 > 0, F.col(c)) for c in history.STATE[:3]})
    found = sorted(tuple(r) for r in history.state_periods(few, ranges).collect())
    assert found == periods(few.collect())


def test_history_of_odd_rows(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "permit_requests.parquet")).collect()
    assert sorted((tuple(r) for r in history.request_history(spark, odd).collect()), key=lambda p: p[:2]) == periods(rows)


def test_blocks_cover_each_day_once(spark):
    pairs = [(a, b) for a in range(20) for b in range(a, 21)]
    found = spark.createDataFrame(pairs, "a int, b int").select("a", "b", history.day_blocks(F.col("a"), F.col("b"), 5).alias("blocks"))
    for a, b, blocks in found.collect():
        days = [d for level, n in blocks for d in range(n << level, (n + 1) << level)]
        assert sorted(days) == list(range(a, b))


def test_backlog_equals_a_triage_of_each_day(spark, exports, sf001):
    groups = read_table(spark, sf001, "nationality_groups")
    cfg = triage.TriageConfig(caps={6: 3, 7: 1, 8: 1, 10: 2, 11: 0})
    found = defaultdict(set)
    for r in history.backlog(exports, groups, cfg).collect():
        found[r.day].add(tuple(r)[1:])
    day = utc_date(F.col("exported_at"))
    first, last = exports.agg(F.min(day), F.max(day)).first()
    assert sorted(found) == [first + timedelta(days=k) for k in range((last - first).days + 1)]
    for d, counts in found.items():
        rows = exports.filter((day <= F.lit(d)) & F.col("request_id").isNotNull())
        newest = rows.groupBy("request_id").agg(F.max_by(F.struct(*master.COPIED), F.struct("exported_at", "seq")).alias("r"))
        ranked = triage.triage_classified(newest.select("request_id", "r.*"), groups, cfg, ("Combined",))
        assert counts == {tuple(r) for r in triage.tier_stats(ranked, zero_fill=True).collect()}


def test_backlog_without_exports(spark, exports, sf001):
    groups = read_table(spark, sf001, "nationality_groups")
    assert history.backlog(exports.filter("false"), groups).isEmpty()


def test_only_long_histories_are_cut(spark, exports, monkeypatch):
    few = exports.withColumn("request_id", F.when(F.col("seq") % 2 == 0, 1).otherwise(F.col("request_id") % 50 + 2))
    monkeypatch.setattr(history, "ONE_RANGE_ROWS", few.count() // 4)
    found = sorted(tuple(r) for r in history.state_periods(few).collect())
    assert found == periods(few.collect())
