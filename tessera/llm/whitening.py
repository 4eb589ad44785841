"""Whitening of vectors: projection on the leading components, each scaled to a variance of 1.

Sums and centred products are added up in the tasks that read the vectors, and
then by place in the covariance matrix, so that no task holds more than that
matrix. Only its d * d entries, for vectors of d entries, reach the driver,
which finds the components. These go back to the tasks that project the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.eigen import leading_eigenpairs
from tessera.llm.tables import stored
from tessera.sources.tables import table_path

COMPONENTS = 8
# A component with less than this share of the total variance is rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Moments:
    """Of ``n`` vectors: the exact sums of their entries, the means and the covariance (divisor n)."""

    n: int
    sums: list
    mean: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """The mean, the components as rows, their variances, and the share of the whole variance that each explains."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def is_complete(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite entries."""
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True))


def matrix_of(column: pa.ListArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    entries = column.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(column), -1)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each length of vectors in this task: how many there are, and the sum at each place."""
    found = {}
    for batch in batches:
        column = batch.column(0)
        widths = pc.list_value_length(column)
        for width in pc.unique(widths).to_pylist():
            rows = matrix_of(column.filter(pc.equal(widths, width)))
            n, sums = found.get(width, (0, 0))
            found[width] = (n + len(rows), sums + rows.sum(axis=0))
    for width, (n, sums) in found.items():
        columns = [np.full(width, width), np.arange(width), np.full(width, n), sums]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["width", "place", "n", "total"])


def _products(mean: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of products of centred entries over this task's vectors, for each pair of places."""
        sums = np.zeros((len(mean), len(mean)))
        for batch in batches:
            rows = matrix_of(batch.column(0)) - mean
            sums += rows.T @ rows
        for i, row in enumerate(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row) - i, i)), pa.array(np.arange(i, len(row))), pa.array(row[i:])], names=["i", "j", "total"])

    return run


def moments(rows: DataFrame, vector: str) -> Moments | None:
    """Moments of a column of complete vectors of numbers; None without any.

    Vectors of the most frequent length count (of the longest such, in a tie).
    Sums of whole numbers are exact.
    """
    vectors = rows.select(F.col(vector).alias("v")).where("size(v) > 0")
    kind = "long" if dict(rows.dtypes)[vector] == "array<bigint>" else "double"
    totals = vectors.mapInArrow(_totals, f"width long, place long, n long, total {kind}")
    totals = stored(totals.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "vector-sums")
    first = totals.orderBy(F.desc("n"), F.desc("width")).first()
    if first is None:
        return None
    n, sums = first.n, [r.total for r in totals.where(F.col("width") == first.width).orderBy("place").collect()]
    mean = np.array([s / n for s in sums])
    products = vectors.where(F.size("v") == len(sums)).mapInArrow(_products(mean), "i long, j long, total double")
    covariance = np.zeros((len(sums), len(sums)))
    for r in products.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        covariance[r.i, r.j] = covariance[r.j, r.i] = r.total / n
    return Moments(n, sums, mean, covariance)


def fit_whitening(found: Moments, count: int = COMPONENTS) -> Whitening:
    """The ``count`` leading components, or fewer where fewer have any variance."""
    variances, components = leading_eigenpairs(found.covariance, min(count, len(found.mean)))
    whole = np.trace(found.covariance)
    real = variances > LEAST_SHARE * whole
    return Whitening(found.mean, components[real], variances[real], variances[real] / whole if whole else variances[real])


def project(rows: DataFrame, vector: str, fitted: Whitening, into: str = "whitened") -> DataFrame:
    """``rows`` with a column ``into``: the whitened vector, or null where ``vector`` is null or has another length."""
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    width, mean = len(fitted.mean), fitted.mean

    @F.pandas_udf("array<double>")
    def whitened(column):
        fits = [v is not None and len(v) == width for v in column]
        done = iter((np.array([v for v, fit in zip(column, fits) if fit]).reshape(-1, width) - mean) @ scaled)
        return pd.Series([next(done) if fit else None for fit in fits], dtype=object)

    return rows.withColumn(into, whitened(F.col(vector)))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's eight leading whitened coordinates, one row each, over entries rounded down to 1/1024.

    Embeddings that are null or hold null or non-finite entries are left out.
    ``deviation`` is n * n times the squared distance from the mean, in whole
    numbers, or null if it passes 64 bits. ``identity_error`` says how far the
    covariance of all whitened vectors is from the identity matrix.
    """
    rows = spark.read.parquet(table_path(sf_dir, "embeddings")).select("vec_id", "embedding").where(is_complete(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100000)
    rows = stored(rows.select("vec_id", whole.alias("x")), "whole-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = moments(rows, "x")
    if found is None:
        return spark.createDataFrame([], schema)
    fitted = fit_whitening(found)
    done = stored(project(rows, "x", fitted).where("whitened is not null"), "whitened-vectors")
    after = moments(done, "whitened")
    error = float(np.max(np.abs(after.covariance - np.eye(len(after.mean))))) if after else 0.0
    n = F.lit(found.n).cast("long")
    far = F.zip_with("x", F.lit(found.sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, n), s))
    deviation = F.aggregate(far, F.lit(0).cast("long"), lambda whole, d: F.try_add(whole, F.try_multiply(d, d)))
    each = done.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), F.col("place"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
