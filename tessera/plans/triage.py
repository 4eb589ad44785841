"""Triage: rank the request export into Accepted, Rejected and Combined work queues.

Each request is classified by the 23-tier rule set separately in its own
status sheet and in the Combined sheet, because the capped tiers count their
places per sheet. The sheets are then ranked by tier, longest waiting first,
ties in input order, and numbered with a distributed ordinal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rules import (
    ALL_TIERS,
    DEFAULT_TIER,
    priority_rules,
)
from tessera.functions.status import docs_class, legacy_docs_class, sheet_of
from tessera.functions.text import has_visible_char
from tessera.operators.classify import capped_admissions, classify
from tessera.operators.ordinal import falling, rising, with_ordinal
from tessera.operators.stats import count_table
from tessera.session import maybe_broadcast
from tessera.sources.tables import DOUBLE_COLUMNS, nan_to_null, read_table, table_path

QUEUE_SHEETS = ("Accepted", "Rejected", "Combined")
STATUS_SHEETS = ("Accepted", "Rejected")
QUEUE_COLUMNS = (
    "sheet", "position", "seq", "priority", "request_id", "name", "nationality",
    "type", "gender", "days_waiting", "docs_class",
)
# The days waiting as exported; rules and sorting use a copy in which NaN is null.
GIVEN_DAYS = "_given_days_waiting"
# Places taken per capped tier where a run follows an earlier one and none are typed in.
USED_PLACES = {6: 30, 7: 60, 8: 10, 10: 75, 11: 0}


@dataclass(frozen=True)
class TriageConfig:
    """Parameters of one triage run.

    ``outcome`` restricts the status sheets to ``"lawp"`` or ``"non_lawp"``
    rows; the Combined sheet keeps every row unless ``outcome_in_combined``.
    ``legacy`` selects the older eligibility pre-filter and status lists with
    the last-day rule fixed at five days.
    """

    payment: str | None = "No"
    urgency_days: float = 5
    last_day: float = 5
    caps: dict = field(default_factory=dict)
    seeds: dict = field(default_factory=dict)
    outcome: str | None = None
    outcome_in_combined: bool = False
    legacy: bool = False

    def rules(self):
        last_day = 5 if self.legacy else self.last_day
        return priority_rules(self.urgency_days, last_day, self.caps)


def african_nationalities(groups: DataFrame) -> DataFrame:
    """Distinct nationality strings grouped as African."""
    return groups.filter(F.col("grp") == "African").select(
        F.col("nationality").alias("_afr_nationality")
    ).distinct()


# Up to so many nationalities are tested in place; a longer list is joined.
MAX_INLINE_VALUES = 1000


def with_african(df: DataFrame, groups: DataFrame, column: str = "nationality") -> DataFrame:
    """Add boolean ``is_african``: exact membership of ``column`` in the African group.

    The grouping is mostly a short lookup list, so membership is a set test in
    generated code rather than a join.
    """
    african = african_nationalities(groups)
    values = sorted(r[0] for r in african.limit(MAX_INLINE_VALUES + 1).collect() if r[0] is not None)
    if len(values) > MAX_INLINE_VALUES:
        joined = df.join(african, F.col(column) == F.col("_afr_nationality"), "left")
        return joined.withColumn("is_african", F.col("_afr_nationality").isNotNull()).drop("_afr_nationality")
    member = F.col(column).isin(*values) if values else F.lit(False)
    return df.withColumn("is_african", F.coalesce(member, F.lit(False)))


def scoped_requests(requests: DataFrame, groups: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Eligible requests, each repeated once per sheet it belongs to (column ``sheet``)."""
    df = nan_to_null(requests.withColumn(GIVEN_DAYS, F.col("days_waiting")), DOUBLE_COLUMNS)
    if cfg.legacy:
        df = df.filter(
            (F.col("has_mb") == "No") & (F.col("has_contract_mb") == "No") & (F.col("payment_added") == "No")
        )
        cls = legacy_docs_class(F.col("docs_status"))
    else:
        if cfg.payment is not None:
            df = df.filter(F.col("payment_added") == cfg.payment)
        cls = docs_class(F.col("docs_status"))
    df = df.withColumn("docs_class", cls).filter(F.col("docs_class").isNotNull())
    own = sheet_of(F.col("docs_class"))
    combined = F.lit("Combined")
    if cfg.outcome in ("lawp", "non_lawp"):
        lawp = F.col("outcome").eqNullSafe("LAWP")
        match = lawp if cfg.outcome == "lawp" else ~lawp
        own = F.when(match, own)
        if cfg.outcome_in_combined:
            combined = F.when(match, combined)
    sheets = F.filter(F.array(own, combined), lambda s: s.isNotNull())
    df = with_african(df, groups)
    return df.withColumn("sheet", F.explode(sheets))


def triage_classified(requests: DataFrame, groups: DataFrame, cfg: TriageConfig,
                      sheets: tuple[str, ...] = QUEUE_SHEETS) -> DataFrame:
    """Scoped requests with ``priority``, classified per sheet in seq order.

    Sheets are independent, so only the ``sheets`` asked for are classified.
    """
    scoped = scoped_requests(requests, groups, cfg)
    if tuple(sheets) != QUEUE_SHEETS:
        scoped = scoped.filter(F.col("sheet").isin(*sheets))
    return classify(scoped, cfg.rules(), DEFAULT_TIER, "seq", ["sheet"], cfg.seeds, scopes=tuple(sheets))


def rank_order() -> list:
    """Queue order within a sheet: tier, then longest waiting (nulls last), then input order."""
    return [*rising("priority"), *falling("days_waiting"), F.col("seq")]


def rank_sheets(df: DataFrame, name: str = "position") -> DataFrame:
    """Number each sheet in queue order."""
    return with_ordinal(df, rank_order(), ["sheet"], name)


def triage_queue(requests: DataFrame, groups: DataFrame, cfg: TriageConfig | None = None,
                 sheets: tuple[str, ...] = QUEUE_SHEETS) -> DataFrame:
    """Ranked Accepted, Rejected and Combined queues, or only the ``sheets`` asked for (columns ``QUEUE_COLUMNS``)."""
    cfg = cfg or TriageConfig()
    columns = [c for c in QUEUE_COLUMNS if c != "position"]
    return as_given(rank_sheets(triage_classified(requests, groups, cfg, sheets).select(*columns, GIVEN_DAYS)))


def as_given(ranked: DataFrame) -> DataFrame:
    """The queue columns, with the days waiting as the export has them."""
    return ranked.withColumn("days_waiting", F.col(GIVEN_DAYS)).select(*QUEUE_COLUMNS)


def load_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The request export as stored, NaN included, and the nationality groups."""
    requests = spark.read.parquet(table_path(base_dir, "permit_requests"))
    return requests, read_table(spark, base_dir, "nationality_groups")


def triage_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three ranked queues from the request export of ``base_dir``."""
    return triage_queue(*load_inputs(spark, base_dir))


def triage_seeded_caps(spark: SparkSession, base_dir: str, used: dict[int, int] | None = None) -> DataFrame:
    """The three ranked queues when an earlier run has taken some of the capped tiers' places."""
    cfg = TriageConfig(seeds=USED_PLACES if used is None else used)
    return triage_queue(*load_inputs(spark, base_dir), cfg)


def assign_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request classified once, in input order, with the default caps."""
    requests, groups = load_inputs(spark, base_dir)
    df = with_african(nan_to_null(requests), groups)
    out = classify(df, TriageConfig().rules(), DEFAULT_TIER, "seq")
    return out.select("seq", "request_id", "priority")


def capped_tier_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and capped tier: qualifying rows, admitted rows and the last admitted seq."""
    requests, groups = load_inputs(spark, base_dir)
    cfg = TriageConfig()
    scoped = scoped_requests(requests, groups, cfg)
    adm = capped_admissions(scoped, cfg.rules(), "seq", ["sheet"], cfg.seeds)
    caps = {r.tier: r.cap for r in cfg.rules() if r.cap is not None}
    domain = scoped.sparkSession.createDataFrame(
        [(s, t) for s in QUEUE_SHEETS for t in sorted(caps)], "sheet string, tier int"
    )
    joined = domain.join(F.broadcast(adm), ["sheet", "tier"], "left")
    return joined.select(
        "sheet", "tier",
        F.coalesce("qualified", F.lit(0)).alias("qualified"),
        F.coalesce("admitted", F.lit(0)).alias("admitted"),
        "last_admitted_seq",
    )


# --- statistics ----------------------------------------------------------


def gender_measures() -> dict:
    """Rows with gender exactly 'Male', exactly 'Female', and all rows."""
    return {"males": F.col("gender") == "Male", "females": F.col("gender") == "Female", "total": None}


def tier_domain(spark: SparkSession, sheets: tuple[str, ...] | None) -> DataFrame:
    """Every tier 1..23, per sheet when sheets are given."""
    if sheets is None:
        return spark.createDataFrame([(t,) for t in ALL_TIERS], "priority int")
    return spark.createDataFrame([(s, t) for s in sheets for t in ALL_TIERS], "sheet string, priority int")


def tier_stats(queue: DataFrame, by: tuple[str, ...] = (), sheets: tuple[str, ...] | None = None,
               zero_fill: bool = False) -> DataFrame:
    """Males, females and total per tier (and ``by`` columns); all 23 tiers with ``zero_fill``."""
    domain = tier_domain(queue.sparkSession, sheets) if zero_fill else None
    return count_table(queue, [*by, "priority"], gender_measures(), domain)


def sheet_tier_stats(classified: DataFrame, sheets=STATUS_SHEETS) -> DataFrame:
    """Per status sheet and tier 1..23, zero-filled."""
    rows = classified.filter(F.col("sheet").isin(*sheets))
    return tier_stats(rows, ("sheet",), tuple(sheets), zero_fill=True)


def tier_gender_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier statistics of the Accepted and Rejected queues, all 23 tiers each."""
    classified = triage_classified(*load_inputs(spark, base_dir), TriageConfig(), STATUS_SHEETS)
    return sheet_tier_stats(classified)


def tier_stats_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted plus Rejected tier statistics per tier (not a recount of Combined)."""
    per_sheet = tier_gender_stats(spark, base_dir)
    return per_sheet.groupBy("priority").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("males", "females", "total")]
    )


def combined_tier_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier statistics of the unpaid Combined queue, all 23 tiers."""
    classified = triage_classified(*load_inputs(spark, base_dir), TriageConfig(), ("Combined",))
    return tier_stats(classified, zero_fill=True)


def tier_labels(queue: DataFrame, numbers: dict[int, float]) -> DataFrame:
    """priority and priority_name: the label that ``queue`` uses most for each tier.

    ``numbers`` gives the number of days that a tier's label names, which replaces the one in the queue.
    """
    named = queue.filter(F.col("priority").isNotNull() & has_visible_char(F.col("priority_name")))
    uses = named.groupBy("priority", "priority_name").agg(F.count(F.lit(1)).alias("n"))
    most = uses.groupBy("priority").agg(F.min(F.struct(-F.col("n"), "priority_name")).alias("most"))
    label = F.col("most.priority_name")
    for tier, days in numbers.items():
        label = F.when(F.col("priority") == tier, F.regexp_replace("most.priority_name", r"\d+(\.\d+)?", f"{days:g}")).otherwise(label)
    return most.select("priority", label.alias("priority_name"))


def label_priority(spark: SparkSession, base_dir: str, urgency_days: float = 5, last_day: float = 5) -> DataFrame:
    """The Combined queue with each tier's display label, as the queue in use words it."""
    cfg = TriageConfig(urgency_days=urgency_days, last_day=last_day)
    queue = triage_queue(*load_inputs(spark, base_dir), cfg).filter(F.col("sheet") == "Combined")
    labels = tier_labels(read_table(spark, base_dir, "work_queue"), {4: urgency_days, 13: urgency_days, 5: last_day})
    return queue.join(maybe_broadcast(labels), "priority", "left").select(
        "position", "seq", "priority", "priority_name", "request_id", "name", "nationality", "type", "gender", "days_waiting",
    )
