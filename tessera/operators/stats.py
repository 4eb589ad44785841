"""Zero-filled count tables: conditional counts per key over a fixed key domain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_table(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Column | None],
    domain: DataFrame | None = None,
) -> DataFrame:
    """Count rows per ``by`` key: each measure counts rows where its condition holds
    (``None`` counts every row).

    The counts are a partial aggregate (combined map-side before the shuffle).
    With a ``domain`` of all keys (a small fixed table, one row per key),
    exactly its keys appear, with zeros where no row has them.
    """
    aggs = [
        (F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(name)
        for name, cond in measures.items()
    ]
    counts = df.groupBy(*by).agg(*aggs)
    if domain is None:
        return counts
    # The domain is a small fixed table; keeping only counts of its keys bounds
    # the counts by the domain's size (one row per key), so both may be broadcast.
    in_domain = counts.join(F.broadcast(domain.select(*by)), list(by), "left_semi")
    joined = domain.join(F.broadcast(in_domain), list(by), "left")
    return joined.select(
        *[c for c in domain.columns],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )
