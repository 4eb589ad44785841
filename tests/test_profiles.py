"""Approximate profiles against exact counts, labels, and loads of the replacement dealing."""

import pandas as pd

from tessera.plans import  profile, triage


def test_distinct_estimates_within_five_percent(spark, sf01):
    got = profile.approx_distinct_requests(spark, sf01).toPandas()
    req = pd.read_parquet(f"{sf01}/permit_requests.parquet")
    exact = req.groupby(req.nationality.fillna("<null>"), dropna=False).agg(
        rows=("seq", "size"), ids=("request_id", "nunique"))
    for r in got.itertuples():
        e = exact.loc["<null>" if r.nationality is None else r.nationality]
        assert r.rows == e.rows
        assert abs(r.distinct_ids - e.ids) <= 0.05 * e.ids


def test_quantiles_within_rank_bound(spark, sf01):
    got = profile.approx_waiting_quantiles(spark, sf01).toPandas()
    q = pd.read_parquet(f"{sf01}/work_queue.parquet")
    q = q[(q.sheet == "Combined") & q.priority.notna() & q.days_waiting.notna()]
    for r in got.itertuples():
        values = sorted(q[q.priority == r.priority].days_waiting)
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_labels_are_those_in_use_with_the_given_days(spark, sf01):
    names = {}
    for days in (5, 7.5):
        got = triage.label_priority(spark, sf01, urgency_days=days, last_day=3)
        names[days] = dict(got.select("priority", "priority_name").distinct().collect())
    used = pd.read_parquet(f"{sf01}/work_queue.parquet").dropna(subset=["priority", "priority_name"])
    most = {int(k): v.mode()[0] for k, v in used.groupby("priority").priority_name}
    others = set(names[5]) - {4, 5, 13}
    assert len(others) > 15 and all(names[5][t] == names[7.5][t] == most[t] for t in others)
    assert [names[7.5][t] for t in (4, 5, 13)] == [most[4].replace("5", "7.5"), most[5].replace("5", "3"), most[13].replace("5", "7.5")]
