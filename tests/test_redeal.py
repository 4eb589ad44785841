"""Dealing on from an earlier deal, dealing a merged triage, and conflicting flags, against plain loops."""

import json
import random
from datetime import datetime

import pytest

from tessera.plans import master, triage


def one_by_one(fresh, owners, indices):
    """{request: (worker, position, kept)} by giving each request in turn to the worker with the fewest."""
    owner = {i: owners[i] for i, _ in fresh if i in owners}
    loads = {w: sum(o == w for o in owner.values()) for w in indices}
    kept = set(owner)
    for i, _ in sorted(fresh, key=lambda r: r[1]):
        if i not in owner:
            owner[i] = min(indices, key=lambda w: (loads[w], w))
            loads[owner[i]] += 1
    places, found = dict.fromkeys(indices, 0), {}
    for i, _ in sorted(fresh, key=lambda r: r[1]):
        places[owner[i]] += 1
        found[i] = (owner[i], places[owner[i]], i in kept)
    return found


def test_flags_of_the_latest_task(spark):
    def task(i, hour, *requests):
        return (i, datetime(2024, 1, 1, hour), json.dumps({"requests": [{"id": a, "mb": b, "contractMb": c} for a, b, c in requests]}))

    # Made up for the test: numbers that only say whether there is one.
    tasks = [
        task(1, 5, (1, "9", None), (2, "9", None), (None, "9", "9")), task(2, 5, (1, "", ""), (3, "", "7"), (3, " ", "")),
        task(9, 4, (1, "9", "9"), (4, None, None)), task(2, 5, (1, "", "")),
    ]
    tasks = spark.createDataFrame(tasks, "task_id long, fetched_at timestamp, body string")
    rows = [(1, "Yes", None), (2, "Yes", "No"), (3, "yes", None), (4, None, "Yes"), (5, "Yes", "Yes")]
    exports = spark.createDataFrame([(*r, datetime(2024, 1, 2)) for r in rows], "request_id long, has_mb string, has_contract_mb string, last_exported_at timestamp")
    queue = spark.createDataFrame([(3,), (3,), (None,)], "request_id long")
    found = master.flag_conflicts(exports, tasks, queue).orderBy("request_id").collect()
    assert [(r.request_id, r.export_mb, r.task_mb, r.export_contract_mb, r.task_contract_mb, r.fetched_at.hour, r.queued) for r in found] == [
        (1, "Yes", "No", "No", "No", 5, False), (3, "No", "Yes", "No", "No", 5, True), (4, "No", "No", "Yes", "No", 4, False)
    ]
