"""Distributed ordinals against plain sorting, with a hot group, null keys and ties broken by seq."""

import random

from pyspark.sql import functions as F

from tessera.operators.ordinal import falling, order_rows, top_n_per_group, with_ordinal

def _frame(spark, n=5000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        # A third of the rows share one group: the hot key.
        grp = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        score = rnd.choice([None, 1.0, 2.0, 3.0, rnd.random()])
        rows.append((seq * 3 + 1, grp, score))
    return spark.createDataFrame(rows, "seq long, grp string, score double")

def _expected(pdf, keep=None):
    pdf = pdf if keep is None else pdf[keep(pdf)]
    pdf = pdf.assign(_g=pdf.grp.fillna("\0"), _null=pdf.score.isna())
    pdf = pdf.sort_values(["_g", "_null", "score", "seq"], ascending=[True, True, False, True])
    pdf["want"] = pdf.groupby("_g", dropna=False).cumcount() + 1
    return dict(zip(pdf.seq, pdf.want))

def test_ordinal_per_group_matches_sort(spark):
    df = _frame(spark)
    got = with_ordinal(df, [*falling("score"), F.col("seq")], ["grp"], "pos", buckets=7)
    want = _expected(df.toPandas())
    assert {r.seq: r.pos for r in got.collect()} == want

def test_subset_numbering_reuses_the_order(spark):
    df = _frame(spark)
    ordered = order_rows(df, [*falling("score"), F.col("seq")], ["grp"], buckets=5)
    got = ordered.number("pos", F.col("seq") % 2 == 0)
    want = _expected(df.toPandas(), keep=lambda p: p.seq % 2 == 0)
    assert {r.seq: r.pos for r in got.collect()} == want

def test_global_ordinal_and_large_top_n(spark):
    df = _frame(spark, n=3000)
    got = with_ordinal(df, [F.col("seq")], (), "k", buckets=6).collect()
    assert sorted((r.seq, r.k) for r in got) == [(s, i + 1) for i, s in enumerate(sorted(r.seq for r in got))]
    top = top_n_per_group(df, [F.col("seq")], ["grp"], 1200, "r").toPandas()
    pdf = df.toPandas()
    for g, part in pdf.groupby(pdf.grp.fillna("\0")):
        want = sorted(part.seq)[:1200]
        have = top[top.grp.fillna("\0") == g].sort_values("r")
        assert list(have.seq) == want and list(have.r) == list(range(1, len(want) + 1))

def test_nth_row_of_each_group(spark):
    df = _frame(spark)
    wanted = [("hot", 900), ("a", 1), ("b", 10**6), (None, 7), ("absent", 1)]
    table = spark.createDataFrame(wanted, "grp string, place long")
    ordered = order_rows(df, [*falling("score"), F.col("seq")], ["grp"], buckets=9)
    got = {r.grp: r.seq for r in ordered.nth(table, "place").collect()}
    want, groups = _expected(df.toPandas()), {r.seq: r.grp for r in df.collect()}
    assert got == {groups[seq]: seq for seq, k in want.items() if (groups[seq], k) in wanted}

def test_few_rows_and_none(spark):
    df = _frame(spark, n=1)
    assert [r.k for r in with_ordinal(df, ["seq"], (), "k").collect()] == [1]
    assert with_ordinal(df.limit(0), ["seq"], ["grp"], "k").collect() == []

def test_rows_are_worked_out_at_most_twice(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(seq):
        worked_out.add(1)
        return seq

    df = spark.range(0, 4000, numPartitions=4).select(counted("id").alias("seq"))
    numbered = with_ordinal(df, ["seq"], (), "k", buckets=5)
    for _ in range(2):
        assert {(r.seq, r.k) for r in numbered.collect()} == {(i, i + 1) for i in range(4000)}
    assert worked_out.value <= 2 * 4000
