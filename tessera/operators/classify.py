"""First-match classification with capacity-limited rules.

A capped rule admits only the first ``cap - seed`` rows (in ``seq`` order,
per scope) that satisfy its predicate, whether or not an earlier rule wins
those rows. The counters of different rules are therefore independent: each
capped rule reduces to a cutoff ``seq`` per scope, found with a per-group
top-k, and the rule becomes ``predicate AND seq <= cutoff``. No sequential
pass over the rows is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.rules import Rule
from tessera.operators.ordinal import GROUP_LIMIT_MAX, with_ordinal
from tessera.session import maybe_broadcast

_SCOPE = "_cls_scope"
# Up to this many scopes the cutoffs are inlined as literals instead of joined.
MAX_INLINE_SCOPES = 64


def _inline_cutoff(rows, scope_cols: Sequence[str], tier: int) -> Column:
    expr = None
    for row in rows:
        match = None
        for c in scope_cols:
            test = F.col(c).eqNullSafe(F.lit(row[c]))
            match = test if match is None else match & test
        value = F.lit(row[f"_cut_{tier}"]).cast("long")
        expr = F.when(match, value) if expr is None else expr.when(match, value)
    return F.lit(None).cast("long") if expr is None else expr


def _quota(rule: Rule, seeds: Mapping[int, int] | None) -> int:
    seed = (seeds or {}).get(rule.tier, 0) or 0
    return max(int(rule.cap) - int(seed), 0)


def _capped_matches(df: DataFrame, capped: Sequence[Rule], seq: str, scope: Sequence[str]) -> DataFrame:
    """One row per (row, capped rule it satisfies): scope columns, seq, tier."""
    tiers = F.array(*[F.when(r.predicate, F.lit(r.tier)) for r in capped])
    return df.select(
        *scope, F.col(seq).alias("_cls_seq"),
        F.explode(F.filter(tiers, lambda t: t.isNotNull())).alias("_cls_tier"),
    )


def _admitted(matches: DataFrame, capped: Sequence[Rule], keys: Sequence[str], seeds) -> DataFrame:
    """The matches each capped rule admits: its first ``cap - seed`` rows per scope by seq."""
    quota = F.lit(0)
    for r in capped:
        quota = F.when(F.col("_cls_tier") == r.tier, F.lit(_quota(r, seeds))).otherwise(quota)
    largest = max((_quota(r, seeds) for r in capped), default=0)
    if largest <= GROUP_LIMIT_MAX:
        # Literal bound: planned as a partial per-group limit before the shuffle.
        w = Window.partitionBy(*keys).orderBy("_cls_seq")
        ranked = matches.withColumn("_cls_rn", F.row_number().over(w)).filter(
            F.col("_cls_rn") <= F.lit(largest)
        )
    else:
        ranked = with_ordinal(matches, ["_cls_seq"], keys, "_cls_rn")
    return ranked.filter(F.col("_cls_rn") <= quota)


def capped_admissions(
    df: DataFrame,
    rules: Sequence[Rule],
    seq: str = "seq",
    scope: Sequence[str] = (),
    seeds: Mapping[int, int] | None = None,
) -> DataFrame:
    """Per scope and capped tier: rows qualified, rows admitted, and the last admitted seq.

    Returns columns ``*scope, tier, qualified, admitted, last_admitted_seq``
    for every (scope, tier) with at least one qualifying row.
    """
    capped = [r for r in rules if r.cap is not None]
    matches = _capped_matches(df, capped, seq, scope)
    keys = [*scope, "_cls_tier"]
    admitted = (
        _admitted(matches, capped, keys, seeds)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("admitted"), F.max("_cls_seq").alias("last_admitted_seq"))
    )
    qualified = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("qualified"))
    cond = [qualified[k].eqNullSafe(admitted[k]) for k in keys]
    return qualified.join(admitted, cond, "left").select(
        *[qualified[k] for k in scope],
        qualified["_cls_tier"].cast("int").alias("tier"),
        qualified["qualified"],
        F.coalesce(admitted["admitted"], F.lit(0)).alias("admitted"),
        admitted["last_admitted_seq"],
    )


def cap_cutoffs(
    df: DataFrame,
    rules: Sequence[Rule],
    seq: str = "seq",
    scope: Sequence[str] = (),
    seeds: Mapping[int, int] | None = None,
) -> DataFrame:
    """One row per scope with a ``_cut_<tier>`` column per capped rule (null: no row admitted)."""
    capped = [r for r in rules if r.cap is not None]
    matches = _capped_matches(df, capped, seq, scope)
    keys = [*scope, "_cls_tier"]
    kept = _admitted(matches, capped, keys, seeds)
    return kept.groupBy(*scope).agg(
        *[
            F.max(F.when(F.col("_cls_tier") == r.tier, F.col("_cls_seq"))).alias(f"_cut_{r.tier}")
            for r in capped
        ]
    )


def classify(
    df: DataFrame,
    rules: Sequence[Rule],
    default: int,
    seq: str = "seq",
    scope: Sequence[str] = (),
    seeds: Mapping[int, int] | None = None,
    name: str = "priority",
    scopes: Sequence | None = None,
) -> DataFrame:
    """Add ``name``: the tier of the first rule that holds, else ``default``.

    Capped rules are counted separately within each ``scope`` group in
    ``seq`` order; ``seeds`` gives places already used per capped tier.
    ``scopes``, when given, lists every possible scope value (a fixed domain
    such as the queue sheets), which bounds the cutoff table in advance.
    """
    capped = [r for r in rules if r.cap is not None]
    work = df
    scope_cols = list(scope)
    if not scope_cols:
        work = work.withColumn(_SCOPE, F.lit(0))
        scope_cols = [_SCOPE]
    if capped:
        cuts = cap_cutoffs(work, rules, seq, scope_cols, seeds)
        bounded = scopes is not None and len(scopes) <= MAX_INLINE_SCOPES
        rows = cuts.collect() if bounded or not scope else cuts.limit(MAX_INLINE_SCOPES + 1).collect()
        if len(rows) <= MAX_INLINE_SCOPES:
            # Few scopes: the cutoffs become literals in the rule expressions, so
            # classification is a single projection with no join.
            work = work.withColumns({f"_cut_{r.tier}": _inline_cutoff(rows, scope_cols, r.tier) for r in capped})
        else:
            cuts = maybe_broadcast(cuts)
            cond = [work[c].eqNullSafe(cuts[c]) for c in scope_cols]
            work = work.join(cuts, cond, "left").select(
                work["*"], *[cuts[f"_cut_{r.tier}"] for r in capped]
            )
    expr: Column | None = None
    for r in rules:
        pred = r.predicate
        if r.cap is not None:
            pred = pred & (F.col(seq) <= F.col(f"_cut_{r.tier}"))
        expr = F.when(pred, F.lit(r.tier)) if expr is None else expr.when(pred, F.lit(r.tier))
    tier = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    out = work.withColumn(name, tier.cast("int"))
    return out.drop(*[f"_cut_{r.tier}" for r in capped], _SCOPE)
