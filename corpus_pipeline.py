"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. All but the last return the columns of the documents table. A stage's result
is written before the next stage begins, which first deletes the intermediate
tables of the one before. Rows with a null or empty text have no language and go in
the first stage; an empty table passes through all. Ids are distinct.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, line_dedup, near_dedup, packing, suffix_dedup
from tessera.llm.tables import documents, remove, stored, tracked
from tessera.session import scratch_path

# Texts of a few words may leave two languages nearly equal; below this, none stands out.
LEAST_LANGUAGE_SCORE = 0.3
# A passage of 50 short words has little more than 150 bytes.
PASSAGE_BYTES = 150

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_unused: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that deletes what the stage before it has left behind."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove(spark, _unused)
        _unused.clear()
        with tracked() as made:
            result = function(spark, docs, sf_dir)
        _unused.extend(made)
        return result

    return run_stage


def _with_new_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` without texts of which nothing is left, and with ``n_chars`` as it is now."""
    docs = docs.select(*columns).where(F.length(F.trim("text")) > 0)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs


@stage
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the table names; those without words in any of them go."""
    return language.keep_identified(docs, language.fit_documents(docs), LEAST_LANGUAGE_SCORE)


@stage
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document has."""
    # Written first: a filter on the new text would otherwise be planned below the steps that make it, and repeat them.
    return _with_new_text(stored(line_dedup.remove_repeated_chunks(docs), "cut-lines"), docs.columns)


@stage
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of nearly equal documents, keep the one with the smallest id."""
    kept = near_dedup.near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


@stage
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of some 50 words that still stand in two places."""
    return _with_new_text(suffix_dedup.remove_repeated_passages(docs, length=PASSAGE_BYTES), docs.columns)


@stage
def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training windows, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("passages", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, run_stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        result = run_stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
