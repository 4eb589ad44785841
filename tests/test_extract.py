"""Task flattening and status-page extraction against plain-Python models of their rules."""

import html as html_lib
import json
import re

import pandas as pd
import pytest
from tessera.plans import tasks


def _text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _flatten_model(base):
    docs = pd.read_parquet(f"{base}/task_documents.parquet")
    out = []
    for d in docs.itertuples():
        body = json.loads(d.body)
        for i, r in enumerate(body.get("requests") or []):
            move = r.get("taskMoveInDateWithDaysCount") or ""
            parts = move.split(" - ")
            if len(parts) >= 2:
                date, days = parts[0], parts[1].replace("(", "").replace(")", "").replace(" days", "")
            else:
                date, days = "", ""
            out.append((d.task_id, i, _text(r.get("id")), _text(r.get("mb")),
                        "Yes" if r.get("mb") else "No", date, days,
                        ", ".join(x for x in (r.get("snoozedTasks") or []) if x is not None),
                        _text(r.get("rpaExcluded"))))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_task_snapshot_matches_model(spark, which, request):
    base = request.getfixturevalue(which)
    got = tasks.task_snapshot(spark, base).toPandas()
    got = sorted((r.task_id, r.element_index, r.request_id, r.mb, r.has_mb, r.move_in_date, r.days_count,
                  r.snoozed_tasks, r.excluded) for r in got.itertuples())
    assert got == _flatten_model(base)


def test_task_summary_counts(spark, odd):
    got = tasks.parse_task_documents(spark, odd).toPandas()
    docs = pd.read_parquet(f"{odd}/task_documents.parquet")
    assert len(got) == len(docs)
    want = sorted(
        (d.task_id, len(json.loads(d.body).get("requests") or []),
         sum(1 for r in json.loads(d.body).get("requests") or [] if r.get("mb")))
        for d in docs.itertuples()
    )
    assert sorted((r.task_id, r.n_requests, r.n_with_mb) for r in got.itertuples()) == want


def _page_model(page):
    if page is None:
        return ("Error", "Error")
    found = {}
    for row in re.split(r"<tr\b[^>]*>", page, flags=re.I)[1:]:
        cells = re.findall(r"<td\b[^>]*>(.*?)</td>", row, flags=re.I | re.S)
        cells = [html_lib.unescape(re.sub(r"<[^>]*>", "", c)).strip() for c in cells]
        for a, b in zip(cells, cells[1:]):
            found.setdefault(a, b)
    if "Application Status:" in found and "Transaction Type:" in found:
        return (found["Application Status:"], found["Transaction Type:"])
    return ("Error", "Error")
