"""Physical plans of the heavy jobs: no all-pairs joins, no Python outside the two parsing helpers,
and filters and column pruning reaching the scan."""

import pytest

from tessera.plans import dealing, reports, triage

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    triage.triage_requests, triage.combined_tier_stats, reports.priority_report_combined,
    dealing.distribute_quota,
])
def test_jobs_stay_in_the_jvm_without_pair_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES), plan


def test_triage_scan_is_pruned_and_filtered(spark, sf001):
    text = triage.combined_tier_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_added), EqualTo(payment_added,No)]" in text
    assert "exported_at" not in text.split("ReadSchema:")[1].split("\n")[0]
