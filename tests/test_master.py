"""The request master against a plain loop over the exports, merged in any order, again, and after a stop."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.plans import master


def model(rows):
    found = {}
    for r in sorted((r for r in rows if r.request_id is not None), key=lambda r: (r.exported_at, r.seq)):
        times = found.get(r.request_id, (None, set()))[1] | {r.exported_at}
        found[r.request_id] = (r, times)
    return {
        i: tuple(str(r[c]) for c in master.COPIED) + (min(times), max(times), len(times)) for i, (r, times) in found.items()
    }


def by_id(df):
    return {r.request_id: tuple(str(r[c]) for c in master.COPIED) + (r.first_exported_at, r.last_exported_at, r.exports) for r in df.collect()}


@pytest.fixture(scope="module")
def exports(spark, sf001):
    """Stored requests dealt to few ids and four days, so that ids recur; some rows stand twice."""
    pick, start = random.Random(1), datetime(2024, 3, 1, 22)
    stored = spark.read.parquet(f"{sf001}/permit_requests.parquet").limit(300)
    rows = [r.asDict() | {"request_id": pick.choice([None, *range(40)]), "exported_at": start + timedelta(hours=pick.randrange(74))} for r in stored.collect()]
    rows += [r | {"seq": r["seq"] + 10**6} for r in rows[:50]]
    return spark.createDataFrame(rows, stored.schema)


def test_days_merge_in_any_order_and_again(spark, exports, tmp_path):
    want = model(exports.collect())
    day = utc_date(F.col("exported_at"))
    days = [r[0] for r in exports.select(day).distinct().collect()]
    assert len(days) == 4
    for k, order in enumerate([sorted(days), [*sorted(days, reverse=True), days[1]]]):
        path = str(tmp_path / str(k))
        for d in order:
            master.merge_exports(exports.filter(day == F.lit(d)), path)
        assert by_id(master.current(spark, path)) == want


def test_stopped_merge_is_mended_by_merging_again(spark, exports, tmp_path):
    path = str(tmp_path / "master")
    day = utc_date(F.col("exported_at"))
    first = exports.agg(F.min(day)).first()[0]
    master.merge_exports(exports.filter(day == F.lit(first)), path)
    before = by_id(master.current(spark, path))
    broken = exports.withColumn("name", F.when(F.col("seq") % 7 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stopped"):
        master.merge_exports(broken, path)
    assert by_id(master.current(spark, path)) == before
    master.merge_exports(exports, path)
    assert by_id(master.current(spark, path)) == model(exports.collect())


def test_stored_export_with_odd_rows(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "permit_requests.parquet")).collect()
    assert by_id(master.request_master(spark, odd)) == model(rows)


def test_rows_dealt_out_by_day_and_request_stay_where_they_are(spark, exports):
    rows = exports.withColumn(master.DAY, F.to_date("exported_at")).repartitionByRange(master.DAY, "request_id")
    plan = master.day_states(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_only_the_columns_asked_for_are_read(spark, exports, tmp_path):
    path = str(tmp_path / "master")
    master.merge_exports(exports, path)
    found = master.current(spark, path, ("has_mb",))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "has_mb" in plan and "nationality" not in plan
    full = {r.request_id: (r.has_mb, r.last_exported_at) for r in master.current(spark, path).collect()}
    assert {r.request_id: (r.has_mb, r.last_exported_at) for r in found.collect()} == full
