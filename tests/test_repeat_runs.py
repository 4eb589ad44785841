"""Results that follow their inputs: replaced tables, odd values, long cells and uploaded queues. Rows are made up."""

import math

import pytest
from tessera.plans import dealing, reports, triage
from tessera.sources import desk
from tessera.sources.tables import table_path


def test_copied_days_keep_nan(spark, sf01):
    stored = spark.read.parquet(table_path(sf01, "permit_requests")).select("seq", "days_waiting").collect()
    given = {r.seq: r.days_waiting for r in stored}
    rows = triage.triage_requests(spark, sf01).select("seq", "days_waiting").collect()
    assert any(r.days_waiting is not None and math.isnan(r.days_waiting) for r in rows)
    assert all(repr(given[r.seq]) == repr(r.days_waiting) for r in rows)


def test_legacy_report_keeps_na_as_rejected(spark, sf01):
    requests = spark.read.parquet(table_path(sf01, "permit_requests")).where("docs_status = 'NA'")
    eligible = requests.where("has_mb = 'No' and has_contract_mb = 'No' and payment_added = 'No'")
    report = reports.priority_report_legacy(spark, sf01).where("sheet = 'Rejected'")
    assert eligible.count() > 0 and eligible.join(report, "seq", "left_anti").count() == 0


def test_destinations_with_leading_zeros_and_free_text(spark, tmp_path):
    workers = spark.createDataFrame([(1, "a", "0012"), (2, "b", "sheet of b/x*"), (3, "c", "plain_id")], "worker_index long, worker_name string, dest_id string")
    dealt = spark.createDataFrame([(1, "a", "0012", 1), (1, "a", "0012", 2), (2, "b", "sheet of b/x*", 1)], "worker_index long, worker_name string, dest_id string, worker_position long")
    got = dealing.publish(dealt, workers, str(tmp_path / "out")).collect()
    assert {(r.dest_id, r.rows_written, r.success) for r in got} == {("0012", 2, True), ("sheet of b/x*", 1, True), ("plain_id", 0, True)}


@pytest.mark.parametrize(("text", "value"), [("12", 12), ("12.0", 12), ("1.5", None), ("x", None), (None, None), ("9999999999", None), ("1_0", None)])
def test_whole_numbers(text, value):
    assert desk.whole_number(text, 32) == value


def test_uploaded_queues_and_links(spark, sf01):
    queue = desk.ingest_queue_files(spark, sf01)
    assert {r.sheet for r in queue.select("sheet").distinct().collect()} == set(triage.QUEUE_SHEETS)
    sizes = queue.groupBy("path", "sheet").agg({"position": "max", "*": "count"}).collect()
    assert sizes and all(r["max(position)"] == r["count(1)"] for r in sizes)
    files = spark.read.parquet(table_path(sf01, "desk_files"))
    paths = queue.select("path").union(desk.rejected_queue_files(spark, sf01).select("path")).distinct()
    assert files.where("box = 'queue'").select("path").exceptAll(paths).count() == 0
    links = desk.ingest_link_files(spark, sf01).orderBy("ordinal").collect()
    assert [r.ordinal for r in links] == list(range(1, len(links) + 1))
    assert links == sorted(links, key=lambda r: (r.path, r.row_number))
    assert desk.rejected_link_files(spark, sf01).count() > 0
