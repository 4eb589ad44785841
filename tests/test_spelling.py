"""Spelling effects: a triage of texts that the test has misspelt, against one of the texts before."""

import random

import pytest

from tessera.plans import spelling, triage


@pytest.mark.parametrize("seed", [1, 2])
def test_misspelt_texts_are_found(spark, sf001, seed):
    pick = random.Random(seed)
    requests, _ = triage.load_inputs(spark, sf001)
    cfg = triage.TriageConfig(caps={6: 4, 7: 2, 8: 1, 10: 2, 11: 1})
    groups = spark.createDataFrame([("Kenyan ", "African"), ("KENYAN", "Asian"), ("Ugandan", "African"), (None, "African")], "nationality string, grp string")
    fixed_groups = spark.createDataFrame([("Kenyan", "African"), ("Ugandan", "African")], "nationality string, grp string")
    expected = {c: set(texts) for c, texts in spelling.EXPECTED.items()}
    expected["nationality"] |= {"Kenyan", "Ugandan"}
    as_stored = expected | {"nationality": {"Filipina", "Ethiopian", "Kenyan ", "Ugandan"}}

    right, wrong, misspelt = [], [], {}
    for r in requests.limit(500).collect():
        row = r.asDict()
        for c, texts in spelling.EXPECTED.items():
            known = {t.strip().lower(): t for t in sorted(expected[c], reverse=True)}
            if pick.random() < 0.5 or row[c] is None:
                row[c] = pick.choice([None, *sorted(expected[c]), "else"])
            row[c] = row[c] and known.get(row[c].strip().lower(), row[c])
        right.append(row)
        bad = {c: pick.choice([" {}", "{} ", "\t{} "]).format(row[c].swapcase()) for c in expected if row[c] and pick.random() < 0.1}
        wrong.append(row | bad)
        misspelt[row["seq"]] = [c for c in requests.columns if c in expected and row[c] in expected[c] and wrong[-1][c] not in as_stored[c]]
    right, wrong = (spark.createDataFrame(rows, requests.schema) for rows in (right, wrong))

    def ranked(rows, groups):
        return {r.seq: r for r in triage.triage_classified(rows, groups, cfg, ("Combined",)).collect()}

    then, now = ranked(right, fixed_groups), ranked(wrong, groups)
    assert set(now) < set(then)
    want = {
        seq: (r.docs_class, now[seq].priority if seq in now else None, r.priority, misspelt[seq])
        for seq, r in then.items() if seq not in now or now[seq].priority != r.priority
    }
    found = {r.seq: (r.docs_class, r.priority, r.mended_priority, r.misspelt) for r in spelling.spelling_effect(wrong, groups, cfg).collect()}
    assert found == want
    assert any(not m[-1] for m in want.values())


def test_runs_on_odd_rows(spark, odd):
    found = spelling.triage_spelling_effect(spark, odd)
    assert found.count() == found.select("seq").distinct().count()
