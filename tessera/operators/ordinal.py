"""Dense row numbers over a global order without a single-partition window.

``Window.orderBy`` with no partition key (or with few hot values, such as a queue
sheet) moves every row into one task. Here the rows are dealt to tasks by
contiguous ranges, sorted there and written once; a row's number is its place in
its range, shifted by the number of rows in the earlier ones. Other questions
about the order (the row before, running counts, the n-th row) need no full sort:
a bounded sample of the sort keys fixes the limits of the ranges, and an
expression tells each row its range. Up to a million rows are one range, as one
task sorts them well.

Sort keys are names or columns, all ascending with nulls first; ``rising`` and
``falling`` give the keys of other orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import is_small, materialize, maybe_broadcast

# Largest n for which Spark plans a partial per-group limit
# (spark.sql.optimizer.windowGroupLimitThreshold defaults to 1000).
GROUP_LIMIT_MAX = 1000
# Rows whose keys reach the driver to fix the ranges.
SAMPLE_ROWS = 10_000
MAX_RANGES = 1024
# So many rows are numbered without ranges.
ONE_RANGE_ROWS = 1_000_000

_RANGE = "_ord_range"
_BEFORE = "_ord_before"
_AT = "_ord_at"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rising(c) -> list[Column]:
    """Sort keys of ``c`` ascending, nulls last."""
    return [_as_col(c).isNull(), _as_col(c)]


def falling(c) -> list[Column]:
    """Sort keys of a number ``c`` descending, nulls last."""
    return [_as_col(c).isNull(), -_as_col(c)]


def range_column(df: DataFrame, keys: Sequence[Column], ranges: int) -> Column:
    """An expression for the number of a row's range: about equally many rows each, in the order of ``keys``.

    The sample is the rows with the smallest hashes of their keys, so it is the
    same however often the input is read. At most ``SAMPLE_ROWS`` reach the driver.
    """
    named = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    names = [f"k{i}" for i in range(len(keys))]
    sample = df.select(*named)
    types = [field.dataType for field in sample.schema.fields]
    rows = sample.orderBy(F.xxhash64(*names)).limit(SAMPLE_ROWS).orderBy(*names).collect()
    ranges = min(ranges, MAX_RANGES, len(rows))
    limits = [rows[len(rows) * i // ranges] for i in range(1, ranges)] if ranges > 1 else []
    if not limits:
        return F.lit(0)
    own = F.struct(*named)
    bounds = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(row, types, names)]) for row in limits])
    # Halving steps: each adds its width if the limit that far on isn't beyond the row. The row's
    # key is carried along, as it would otherwise be worked out again in each step.
    steps = F.lit([1 << i for i in range(len(limits).bit_length() - 1, -1, -1)])

    def step_on(state, step):
        on = F.when(F.get(bounds, state["at"] + step - 1) <= state["key"], step).otherwise(0)
        return F.struct((state["at"] + on).alias("at"), state["key"].alias("key"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), own.alias("key")), step_on, lambda state: state["at"])


def _joined(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``table`` where all of ``on`` are equal, nulls included."""
    renamed = {c: f"_ord_k{i}" for i, c in enumerate(on)}
    table = maybe_broadcast(table.withColumnsRenamed(renamed))
    return rows.join(table, [F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]).drop(*renamed.values())


def _number_sorted(rows: DataFrame, keys: Sequence[Column], partition_by: Sequence[str], name: str, ranges: int) -> DataFrame:
    """``rows`` sorted over many tasks and written once, with ``name`` = 1, 2, ... per group."""
    order = [*map(F.col, partition_by), *keys]
    in_order = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = materialize(in_order.withColumn(_AT, F.monotonically_increasing_id()))
    # These ids rise by one within a task, whose number is in the bits above the 33rd.
    placed = placed.withColumn(_RANGE, F.shiftright(_AT, 33))
    groups = [*partition_by, _RANGE]
    counts = materialize(placed.groupBy(*groups).agg(F.min(_AT).alias("_ord_first"), F.count(F.lit(1)).alias("_ord_n")))
    earlier = Window.partitionBy(*partition_by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_ord_n").over(earlier), F.lit(0))
    shifts = counts.select(*groups, (before + 1 - F.col("_ord_first")).alias(_BEFORE))
    return _joined(placed, shifts, groups).select(*rows.columns, (F.col(_AT) + F.col(_BEFORE)).alias(name))


@dataclass(frozen=True)
class OrderedRows:
    """Rows and their total order; any subset of them can be numbered."""

    rows: DataFrame
    columns: tuple[str, ...]
    keys: tuple[Column, ...]
    partition_by: tuple[str, ...]
    ranges: int | None

    def _in_ranges(self) -> DataFrame:
        """The rows with the number of their range."""
        if _RANGE in self.rows.columns:
            return self.rows
        order = [*map(F.col, self.partition_by), *self.keys]
        return self.rows.withColumn(_RANGE, range_column(self.rows, order, self.ranges) if self.ranges else F.lit(0))

    def _counts(self, rows: DataFrame) -> DataFrame:
        """Rows in each range of each group, and before it."""
        earlier = Window.partitionBy(*self.partition_by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy(*self.partition_by, _RANGE).agg(F.count(F.lit(1)).alias("_ord_n"))
        return materialize(counts).withColumn(_BEFORE, F.coalesce(F.sum("_ord_n").over(earlier), F.lit(0)))

    def _numbered(self, rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        groups = [*self.partition_by, _RANGE]
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*self.keys))
        return _joined(rows.withColumn("_ord_place", place), counts, groups).withColumn(name, F.col(_BEFORE) + F.col("_ord_place"))

    def number(self, name: str = "ordinal", keep: Column | None = None) -> DataFrame:
        """The rows (those satisfying ``keep``, if given) with ``name`` = 1, 2, ... per group."""
        rows = (self.rows if keep is None else self.rows.filter(keep)).select(*self.columns)
        if self.ranges:
            return _number_sorted(rows, self.keys, self.partition_by, name, self.ranges)
        place = F.row_number().over(Window.partitionBy(*self.partition_by).orderBy(*self.keys))
        return rows.select(*self.columns, place.cast("long").alias(name))

    def previous(self, column: str, name: str) -> OrderedRows:
        """Add ``name``: the value of ``column`` in the row before, null in the first row of a group."""
        groups = [*self.partition_by, _RANGE]
        before = F.lag(column).over(Window.partitionBy(*groups).orderBy(*self.keys))
        ranged = self._in_ranges()
        rows = ranged.withColumn(name, before)
        if self.ranges:
            # The first row of a range follows the last one of the range before.
            last = ranged.groupBy(*groups).agg(
                F.max_by(column, F.struct(*[k.alias(f"k{i}") for i, k in enumerate(self.keys)])).alias("_ord_last"),
                F.min(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(self.keys)])).alias("_ord_first"),
            )
            earlier = F.lag("_ord_last").over(Window.partitionBy(*self.partition_by).orderBy(_RANGE))
            rows = _joined(rows, materialize(last).withColumn("_ord_last", earlier), groups)
            first = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(self.keys)]) == F.col("_ord_first")
            rows = rows.withColumn(name, F.when(first, F.col("_ord_last")).otherwise(F.col(name))).drop("_ord_last", "_ord_first")
        return replace(self, rows=rows, columns=(*self.columns, name))

    def running_count(self, flag: Column, name: str) -> DataFrame:
        """The rows with ``name``: how many rows of their group satisfy ``flag``, up to and with this one."""
        groups = [*self.partition_by, _RANGE]
        rows = self._in_ranges().withColumn("_ord_flag", F.coalesce(flag, F.lit(False)).cast("long"))
        inside = Window.partitionBy(*groups).orderBy(*self.keys).rowsBetween(Window.unboundedPreceding, 0)
        counted = rows.withColumn(name, F.sum("_ord_flag").over(inside))
        if self.ranges:
            earlier = Window.partitionBy(*self.partition_by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
            sums = materialize(rows.groupBy(*groups).agg(F.sum("_ord_flag").alias("_ord_n")))
            sums = sums.select(*groups, F.coalesce(F.sum("_ord_n").over(earlier), F.lit(0)).alias(_BEFORE))
            counted = _joined(counted, sums, groups).withColumn(name, F.col(name) + F.col(_BEFORE))
        return counted.select(*self.columns, name)

    def nth(self, wanted: DataFrame, n: str) -> DataFrame:
        """For each group that ``wanted`` names, its row at place ``n``, a column of ``wanted``, if it has so many.

        Counting tells which range holds that row, so only that range is sorted.
        """
        rows = self._in_ranges()
        hit = _joined(self._counts(rows), wanted.select(*self.partition_by, F.col(n).alias("_ord_want")), self.partition_by)
        hit = hit.filter((F.col(_BEFORE) < F.col("_ord_want")) & (F.col("_ord_want") <= F.col(_BEFORE) + F.col("_ord_n")))
        found = self._numbered(rows, hit.drop("_ord_n"), _AT)
        return found.filter(F.col(_AT) == F.col("_ord_want")).select(*self.columns)


def order_rows(df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (), buckets: int | None = None) -> OrderedRows:
    """The rows of ``df`` in the order of (``partition_by``, ``order_by``).

    ``order_by`` must make the order total (end it with a unique column such as
    ``seq``), otherwise ties are numbered in an arbitrary order. ``buckets`` is the
    number of ranges; without it there are twice as many as shuffle partitions, or
    one for up to ``ONE_RANGE_ROWS`` rows.
    """
    keys = tuple(_as_col(c) for c in order_by)
    ranges = buckets
    if buckets is None and not is_small(df, ONE_RANGE_ROWS):
        ranges = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return OrderedRows(df, tuple(df.columns), keys, tuple(partition_by), ranges)


def with_ordinal(
    df: DataFrame, order_by: Sequence, partition_by: Sequence[str] = (), name: str = "ordinal", buckets: int | None = None
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ``order_by`` order within each ``partition_by`` group."""
    return order_rows(df, order_by, partition_by, buckets).number(name)


def top_n_per_group(
    df: DataFrame, order_by: Sequence, partition_by: Sequence[str], n: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows per group, numbered 1..n.

    With a literal ``n`` Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so at most ``n`` rows per group leave each map task however
    skewed the groups are. Larger ``n`` goes through :func:`with_ordinal`.
    """
    if n > GROUP_LIMIT_MAX:
        return with_ordinal(df, order_by, partition_by, name).filter(F.col(name) <= F.lit(n))
    w = Window.partitionBy(*partition_by).orderBy(*[_as_col(c) for c in order_by])
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(n))
    return ranked.withColumn(name, F.col(name).cast("long"))
