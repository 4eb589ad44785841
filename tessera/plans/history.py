"""What successive exports say about the past: each request's states, and the backlog at the end of each day.

The backlog needs, for every day, the rows that were valid then. A row is valid
over a stretch of days, so tier counts are sums of what begins and ends each day.
Capped tiers admit the first rows by ``seq`` among those valid that day. For these,
a stretch is cut into blocks of 1, 2, 4, ... days, at most two of each length; each
block keeps only as many rows as the cap, and a day looks at the few blocks that
hold it. No row is repeated for each day of its stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.functions.rules import ALL_TIERS, DEFAULT_TIER
from tessera.operators.ordinal import ONE_RANGE_ROWS, order_rows, top_n_per_group
from tessera.plans.master import DAY, day_states
from tessera.plans.triage import TriageConfig, gender_measures, load_inputs, scoped_requests
from tessera.session import materialize, maybe_broadcast
from tessera.sources.tables import table_path

STATE = ("status", "stage", "outcome", "docs_status", "payment_added", "has_mb", "has_contract_mb")


def state_periods(exports: DataFrame, ranges: int | None = None) -> DataFrame:
    """The periods of each request in which its state stayed the same, numbered from 1 by time.

    Of rows exported at once the one with the largest seq counts. A period ends
    when the next one starts; the last one is open (null). The history of a request
    with more than ``ONE_RANGE_ROWS`` exported rows is cut into ranges; with
    ``ranges``, all histories are cut into so many.
    """
    rows = exports.filter(F.col("request_id").isNotNull())
    if ranges is not None:
        return _ranged_periods(rows, ranges)
    # At most one id for every ONE_RANGE_ROWS rows.
    often = rows.groupBy("request_id").count().filter(F.col("count") > ONE_RANGE_ROWS)
    long = [r.request_id for r in often.select("request_id").collect()]
    if not long:
        return _whole_periods(rows)
    is_long = F.col("request_id").isin(long)
    return _whole_periods(rows.filter(~is_long)).unionByName(_ranged_periods(rows.filter(is_long), None))


def _states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request_id", "exported_at").agg(F.max_by(F.struct(*STATE), "seq").alias("state"))


def _summed_up(numbered: DataFrame) -> DataFrame:
    """A row per period of rows that know theirs."""
    return numbered.groupBy("request_id", F.col("period").cast("int").alias("period")).agg(
        F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("exports"), F.first("state").alias("state")
    )


def _whole_periods(rows: DataFrame) -> DataFrame:
    """Each history is read in one go by one task, so that its rows move there once."""
    by_time = Window.partitionBy("request_id").orderBy("exported_at")
    changed = ~F.col("state").eqNullSafe(F.col("state_before"))
    marked = _states(rows).withColumn("state_before", F.lag("state").over(by_time)).withColumn("changed", changed.cast("int"))
    periods = _summed_up(marked.withColumn("period", F.sum("changed").over(by_time)))
    following = F.lead("valid_from").over(Window.partitionBy("request_id").orderBy("period"))
    return periods.withColumn("valid_to", following).select(
        "request_id", "period", "valid_from", "valid_to", "exports", "state.*"
    )


def _ranged_periods(rows: DataFrame, ranges: int | None) -> DataFrame:
    """Histories of any length, cut into ranges that several tasks read."""
    ordered = order_rows(materialize(_states(rows)), ["exported_at"], ["request_id"], ranges).previous("state", "state_before")
    numbered = ordered.running_count(~F.col("state").eqNullSafe(F.col("state_before")), "period")
    periods = materialize(_summed_up(numbered))
    following = periods.select("request_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["request_id", "period"], "left").select(
        "request_id", "period", "valid_from", "valid_to", "exports", "state.*"
    )


def request_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which state each exported request was in, from when until when."""
    return state_periods(spark.read.parquet(table_path(base_dir, "permit_requests")))


def day_blocks(begin: Column, end: Column, levels: int) -> Column:
    """The blocks that make up the days from ``begin`` to before ``end``: structs of level and number.

    Block ``n`` of level ``l`` holds the 2**l days from n * 2**l on.
    """

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("long")
        low, high = F.ceil(begin / size), F.floor(end / size)
        first = F.when((low < high) & (low % 2 == 1), low)
        last = F.when((low < high) & (high % 2 == 1), high - 1)
        return F.transform(F.array_compact(F.array(first, last)), lambda n: F.struct(level.alias("level"), n.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level))


def valid_rows(exports: DataFrame, first_day: Column, days: int) -> DataFrame:
    """The newest row of each request and export day, valid from day ``begin`` to before day ``end``, counted from 0."""
    newest = day_states(exports).select("request_id", F.date_diff(DAY, first_day).alias("begin"), "newest.*")
    following = F.lead("begin").over(Window.partitionBy("request_id").orderBy("begin"))
    return newest.withColumn("end", F.coalesce(following, F.lit(days)))


def backlog(exports: DataFrame, groups: DataFrame, cfg: TriageConfig | None = None) -> DataFrame:
    """Tier counts of the Combined queue as it stood at the end of each UTC day of ``exports``, zeros included.

    A request stays as it was last exported until a later export changes it. Caps
    are counted anew for each day. Without exports there are no days.
    """
    cfg = cfg or TriageConfig()
    spark = exports.sparkSession
    first, last = exports.agg(F.min(utc_date(F.col("exported_at"))), F.max(utc_date(F.col("exported_at")))).first()
    days = 0 if first is None else (last - first).days + 1
    rules = cfg.rules()
    capped = [r for r in rules if r.cap is not None]
    free = F.coalesce(*[F.when(r.predicate, F.lit(r.tier)) for r in rules if r.cap is None], F.lit(DEFAULT_TIER))
    measures = {m: F.lit(1) if test is None else F.coalesce(test.cast("int"), F.lit(0)) for m, test in gender_measures().items()}

    rows = scoped_requests(valid_rows(exports, F.lit(first), days), groups, cfg).filter(F.col("sheet") == "Combined")
    rows = materialize(rows.select(
        "seq", "begin", "end", free.alias("tier"), *[m.cast("long").alias(name) for name, m in measures.items()],
        F.array_compact(F.array(*[F.when(r.predicate, F.lit(r.tier)) for r in capped])).alias("capped"),
    ))

    # What begins and ends each day, were there no capped tiers.
    def change(day: str, sign: int) -> DataFrame:
        return rows.groupBy(F.col(day).alias("day"), "tier").agg(*[(sign * F.sum(m)).alias(m) for m in measures])

    changes = change("begin", 1).unionByName(change("end", -1))

    # The rows that capped tiers admit: the first of each block, then of each day.
    quota = F.lit(0)
    for r in capped:
        quota = F.when(F.col("cap") == r.tier, F.lit(max(r.cap - cfg.seeds.get(r.tier, 0), 0))).otherwise(quota)
    most = max((r.cap for r in capped), default=0)
    levels = days.bit_length()
    kept = ["seq", "tier", *measures]
    matches = rows.select(*kept, F.explode("capped").alias("cap"), "begin", "end")
    blocks = matches.select(*kept, "cap", F.inline(day_blocks(F.col("begin"), F.col("end"), levels)))
    blocks = top_n_per_group(blocks, ["seq"], ["cap", "level", "block"], most).drop("rank")
    size = F.pow(F.lit(2), F.col("level")).cast("long")
    daily = blocks.select(*kept, "cap", F.explode(F.sequence(F.col("block") * size, (F.col("block") + 1) * size - 1)).alias("day"))
    admitted = top_n_per_group(daily, ["seq"], ["cap", "day"], most).filter(F.col("rank") <= quota)
    # A row goes to the first capped tier that admits it, if that comes before its own.
    placed = admitted.groupBy("day", "seq").agg(F.min("cap").alias("cap"), *[F.first(c).alias(c) for c in kept[1:]])
    moves = materialize(placed.filter(F.col("cap") < F.col("tier")))
    into = moves.groupBy("day", F.col("cap").alias("tier")).agg(*[F.sum(m).alias(m) for m in measures])
    out_of = moves.groupBy("day", "tier").agg(*[(-F.sum(m)).alias(m) for m in measures])

    # One row per day and tier: a table as long as the calendar, however many requests there are.
    calendar = spark.range(days).select(F.col("id").alias("day"), F.explode(F.lit(list(ALL_TIERS))).alias("tier"))
    zeros = calendar.select("*", *[F.lit(0).cast("long").alias(m) for m in measures])

    def per_day(parts: list[DataFrame]) -> DataFrame:
        both = zeros
        for part in parts:
            both = both.unionByName(part)
        return both.filter(F.col("day") < days).groupBy("day", "tier").agg(*[F.sum(m).alias(m) for m in measures])

    so_far = Window.partitionBy("tier").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    standing = per_day([changes]).select("day", "tier", *[F.sum(m).over(so_far).alias(m) for m in measures])
    moved = per_day([into, out_of]).withColumnsRenamed({m: f"moved_{m}" for m in measures})
    counts = standing.join(maybe_broadcast(moved), ["day", "tier"])
    return counts.select(
        F.date_add(F.lit(first).cast("date"), F.col("day").cast("int")).alias("day"), F.col("tier").cast("int").alias("priority"),
        *[(F.col(m) + F.col(f"moved_{m}")).cast("long").alias(m) for m in measures],
    )


def tier_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many unpaid requests stood in each tier of the Combined queue at the end of each day."""
    return backlog(*load_inputs(spark, base_dir))
