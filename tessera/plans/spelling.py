"""What letter case and stray spaces do to the triage.

The triage compares texts exactly, so a request with 'filipina ' or 'no' is
ranked as another or left out. Here each text that only differs from an expected
one in the case of A to Z or in white space at its ends is replaced by it, the
triage runs on both forms, and the rows that it ranks otherwise are returned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.status import APPROVED_SPELLINGS, REJECTED_SPELLINGS
from tessera.functions.text import ustrip
from tessera.plans.triage import TriageConfig, load_inputs, triage_classified, with_african

# The texts that the triage looks for in each column; for nationality, those of the African group come on top.
EXPECTED = {
    "type": ("MV",),
    "client_note": ("SUPER_ANGRY_CLIENT", "PRIORITIZE_VISA"),
    "nationality": ("Filipina", "Ethiopian"),
    "status": ("LANDED_IN_DUBAI",),
    "live_out": ("Yes", "No"),
    "stage": ("Pending COC", "Pending Exit Permit"),
    "outcome": ("LAWP",),
    "attested_gcc": ("Yes",),
    "mfa": ("Yes",),
    "gcc": ("Yes",),
    "docs_status": (*APPROVED_SPELLINGS, *REJECTED_SPELLINGS),
    "payment_added": ("No",),
}


def folded(c: Column) -> Column:
    """``c`` without white space at its ends and with A to Z in lower case."""
    return F.translate(ustrip(c), ascii_uppercase, ascii_lowercase)


def mended(column: str) -> Column:
    """The text that the triage expects in place of ``column``'s, or the folded text if it expects none like it."""
    text = folded(F.col(column))
    by_folded = {t.strip().lower(): t for t in EXPECTED[column]}
    known = F.create_map(*[F.lit(t) for pair in by_folded.items() for t in pair])
    return F.coalesce(F.try_element_at(known, text), text)


def mended_requests(requests: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with mended texts; ``misspelt`` names the columns of a request in which that makes an expected text."""
    mended_groups = groups.withColumn("nationality", mended("nationality"))
    rows = with_african(requests, groups).withColumnRenamed("is_african", "_african")
    rows = rows.withColumns({f"_given_{c}": F.col(c) for c in EXPECTED}).withColumns({c: mended(c) for c in EXPECTED})
    rows = with_african(rows, mended_groups)

    def expected(prefix: str, c: str, african: str) -> Column:
        hit = F.col(prefix + c).isin(*EXPECTED[c])
        return F.coalesce(hit | F.col(african) if c == "nationality" else hit, F.lit(False))

    wrong = [
        F.when(expected("", c, "is_african") & ~expected("_given_", c, "_african"), F.lit(c)) for c in requests.columns if c in EXPECTED
    ]
    rows = rows.withColumn("misspelt", F.array_compact(F.array(*wrong)))
    return rows.select(*requests.columns, "misspelt"), mended_groups


def spelling_effect(requests: DataFrame, groups: DataFrame, cfg: TriageConfig | None = None) -> DataFrame:
    """Rows of the Combined queue whose priority changes, or that come in, once texts are mended.

    ``misspelt`` is empty where only a capped tier has moved the row.
    """
    cfg = cfg or TriageConfig()
    now = triage_classified(requests, groups, cfg, ("Combined",)).select("seq", "priority")
    then = triage_classified(*mended_requests(requests, groups), cfg, ("Combined",))
    then = then.select("seq", "request_id", "docs_class", F.col("priority").alias("mended_priority"), "misspelt")
    both = then.join(now, "seq", "left").filter(~F.col("priority").eqNullSafe(F.col("mended_priority")))
    return both.select("seq", "request_id", "docs_class", "priority", "mended_priority", "misspelt")


def triage_spelling_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that the triage ranks wrongly or leaves out for their spelling, with the columns to mend."""
    return spelling_effect(*load_inputs(spark, base_dir))
