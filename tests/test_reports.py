import pytest
from pyspark.sql import functions as F

from tessera.plans import reports, triage
from tessera.sql import statement
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_segments_match_sql(spark, which, request):
    base = request.getfixturevalue(which)
    assert_same(reports.assign_segment(spark, base), duck(statement("tessera.plans", "queue_segments"), base))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quota_breakdown_matches_sql(spark, which, request):
    base = request.getfixturevalue(which)
    assert_same(reports.quota_breakdown(spark, base), duck(statement("tessera.plans", "segment_quota"), base))


def test_report_views_renumber_inherited_order(spark, odd):
    rep = reports.priority_report_combined(spark, odd).toPandas()
    groups = spark.read.parquet(f"{odd}/nationality_groups.parquet").toPandas()
    african = set(groups[groups.grp == "African"].nationality)
    queue = triage.triage_requests(spark, odd).toPandas()
    for sheet in ("Accepted", "Rejected", "Combined"):
        base = queue[queue.sheet == sheet].sort_values("position")
        got_base = rep[rep.sheet == sheet].sort_values("position")
        assert list(got_base.seq) == list(base.seq)
        keep = base[~base.nationality.isin(african) | (base.nationality == "Ethiopian")]
        view = rep[rep.sheet == sheet + " No-Africans"].sort_values("position")
        assert list(view.seq) == list(keep.seq)
        assert list(view.position) == list(range(1, len(view) + 1))
        assert list(view.priority) == list(keep.priority)


def test_lawp_report_combined_ignores_outcome(spark, sf001):
    lawp = reports.priority_report_lawp(spark, sf001)
    full = reports.priority_report_combined(spark, sf001)
    pick = lambda df: sorted(map(repr, df.filter(F.col("sheet").startswith("Combined")).collect()))
    assert pick(lawp) == pick(full)
    outcomes = (
        lawp.filter(F.col("sheet") == "Accepted").select("seq")
        .join(spark.read.parquet(f"{sf001}/permit_requests.parquet"), "seq")
        .select("outcome").distinct().collect()
    )
    assert [r.outcome for r in outcomes] in ([], ["LAWP"])


def test_top_tiers_are_urgent_and_dense(spark, sf001):
    top = reports.priority_report_top_tiers(spark, sf001).toPandas()
    assert set(top.priority) <= {1, 2, 3, 4, 5}
    for _, g in top.groupby("sheet"):
        assert sorted(g.position) == list(range(1, len(g) + 1))


def test_top_tiers_equal_cut_of_full_report(spark, odd):
    full = reports.priority_report_non_lawp(spark, odd).toPandas()
    top = reports.priority_report_top_tiers(spark, odd).toPandas()
    for sheet, g in full.groupby("sheet"):
        want = g[g.priority.isin([1, 2, 3, 4, 5])].sort_values("position").seq.tolist()
        got = top[top.sheet == sheet].sort_values("position").seq.tolist()
        assert got == want
