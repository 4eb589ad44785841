"""Phrases against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tessera.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def counted(rows, longest=5):
    found = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            own = re.findall("[^ \t]+", piece)
            found[lang or "und"][()] += len(own)
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    return found


def scored(found, support):
    out = set()
    for lang, own in found.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        inside = {q[i : i + k] for q in often for k in range(2, len(q)) for i in range(len(q) - k + 1) if often[q] >= own[q[i : i + k]]}
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * own[()] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, own[p[:k]], own[p[k:]], own[()], score))
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    made = [(pick.choice(["en", "fr", None]), "".join(pick.choice(["a", "B", "é", "dd"]) + pick.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(60))) for _ in range(60)]
    fixed = "new york city"
    return made + [("en", fixed)] * 9 + [("en", None), ("en", ""), (None, " \t"), ("fr", "a" * 5000 + "\x00 b\x7f")]


def test_shards_hold_every_row(rows):
    batch = pa.RecordBatch.from_pylist([{"text": t} for _, t in rows])
    for most in (1, 700, 1 << 20):
        found = list(phrases.shards(iter([batch, batch]), most))
        assert [r["text"] for _, part in found for r in part.to_pylist()] == [t for _, t in rows] * 2
        assert all(size == sum(len((r["text"] or "").encode()) for r in part.to_pylist()) for size, part in found)


def test_equals_counting_everything(spark, rows):
    made = spark.createDataFrame([(1, t, lang, "x", "y") for lang, t in rows], SCHEMA).repartition(7)
    found = phrases.frequent_phrases(made, support=9)
    want = counted(rows)
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == {
        (lang, " ".join(p)): n for lang, own in want.items() for p, n in own.items() if n >= 9 or not p
    }
    assert set(map(tuple, phrases.scored_phrases(found).collect())) == scored(want, 9)


def test_no_documents(spark, nothing):
    assert phrases.frequent_phrases(nothing).collect() == []
