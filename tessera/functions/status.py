"""Document-status classification.

Two sets of spelling lists are in use: the report's lenient lists (padded
forms on either side, and null counted as rejected) and the merge's strict
lists (no trailing-space forms, null unclassified).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report lists: spellings read as approved / rejected (null is rejected too).
APPROVED_SPELLINGS = ("Approved", " Approved", "Approved ", " Approved ", "Maid is already verified and accepted")
REJECTED_SPELLINGS = ("Rejected", " Rejected", "Rejected ", " Rejected ", "NA", " ")

# Merge lists: the narrower spellings for accepted / rejected.
STRICT_ACCEPTED = ("Approved", " Approved", "Maid is already verified and accepted")
STRICT_REJECTED = ("Rejected", " Rejected", "NA", " ")


def docs_class(status: Column) -> Column:
    """'Approved', 'Rejected' or null (row to drop), with null status read as rejected."""
    return (
        F.when(status.isin(*APPROVED_SPELLINGS), F.lit("Approved"))
        .when(status.isNull() | status.isin(*REJECTED_SPELLINGS), F.lit("Rejected"))
    )


def strict_status_class(status: Column) -> Column:
    """'Accepted', 'Rejected' or null under the merge's narrower lists."""
    return (
        F.when(status.isin(*STRICT_ACCEPTED), F.lit("Accepted"))
        .when(status.isin(*STRICT_REJECTED), F.lit("Rejected"))
    )


def legacy_docs_class(status: Column) -> Column:
    """Older report: the strict lists, with null read as rejected; anything else is dropped."""
    return (
        F.when(status.isin(*STRICT_ACCEPTED), F.lit("Approved"))
        .when(status.isNull() | status.isin(*STRICT_REJECTED), F.lit("Rejected"))
    )


def sheet_of(doc_class: Column) -> Column:
    """Queue sheet holding a document class."""
    return F.when(doc_class == "Approved", F.lit("Accepted")).when(
        doc_class == "Rejected", F.lit("Rejected")
    )
