"""Line-first cleaning: lines that are no prose go, then documents that lost too much of their text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.buffers import Spans, blocks, mix, utf8, words
from tessera.llm.tables import documents

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = re.compile(r"[#*$%&|<>]")
# What stands between the entries of a menu or a breadcrumb trail.
SEPARATORS = re.compile(r"(?:^|\s)(?:[|»›>·•]|::)(?=\s|$)")
# Phrases of page furniture; they count in short lines only, where they are not part of an account.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|accept cookies|privacy policy|terms of (?:use|service)|enable javascript"
    r"|sign in|log in|subscribe to our|share on|read more|back to top|powered by|copyright ©",
    re.IGNORECASE,
)
FURNITURE_CHARS = 200
# A document goes if it loses more than this share of its characters.
MOST_LOST = 0.3


def failed_rule(line: str) -> str | None:
    """The first rule that a line breaks: punctuation, navigation or boilerplate; None for prose and blank lines.

    Punctuation: a tenth of the line is symbols, or it is shouted, in capitals
    with an exclamation mark after every third word or more often.
    """
    size = len(line)
    if not size:
        return None
    if size < FURNITURE_CHARS and BOILERPLATE.search(line):
        return "boilerplate"
    n_words = line.count(" ") + 1
    if ("|" in line or not line.isascii() or ">" in line or "::" in line) and 5 * len(SEPARATORS.findall(line)) >= n_words > 2:
        return "navigation"
    if n_words > 2 and 10 * len(SYMBOLS.findall(line)) >= size:
        return "punctuation"
    if 3 * line.count("!") >= n_words > 2 and line.isupper():
        return "punctuation"
    return None


def repeated_words(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, spans: Spans) -> np.ndarray:
    """For each row, how many words lie in runs of three words that it has twice or more."""
    each = spans.hashes(starts, ends)
    n = max(0, len(each) - 2)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(row[:n] == row[2:]) if n else np.zeros(0, np.int64)
    runs = mix(mix(mix(each[inside] ^ row[inside].astype(np.uint64)) ^ each[inside + 1]) ^ each[inside + 2])
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    twice = inside[np.union1d(order[1:][same], order[:-1][same])]
    marked = np.zeros(len(each) + 1, np.int64)
    for k in range(3):
        marked[twice + k + 1] = 1
    return np.diff(np.cumsum(marked)[first])


def clean(text: str) -> tuple[str, int, int]:
    """``text`` without the lines that break a rule, the number of such lines, and of their characters."""
    lines = text.split("\n")
    failed = [bool(line.strip(BLANKS) and failed_rule(line)) for line in lines]
    left = "\n".join(line for line, bad in zip(lines, failed) if not bad)
    return left, sum(failed), sum(len(line) for line, bad in zip(lines, failed) if bad)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        starts, ends, first = words(data, offsets)
        n_words = np.diff(first)
        # Bytes that begin a character, so far.
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        in_words = np.concatenate([[0], np.cumsum(chars[ends] - chars[starts])])
        repeats = repeated_words(starts, ends, first, Spans(data))
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            full = [line for line in text.split("\n") if line.strip(BLANKS)]
            left, failed, lost = clean(text)
            rows.append((len(SYMBOLS.findall(text)), len(full) - len(set(full)), failed, lost / max(1, len(text)), left))
        *counts, texts = zip(*rows)
        symbols, again, failed, lost = map(np.array, counts)
        base_failed = (n_words < 50) | (100 * repeats > 50 * n_words)
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_words": n_words,
            "word_chars": np.diff(in_words[first]),
            "n_symbols": symbols,
            "n_dup_lines": again,
            "n_repeat_words": repeats,
            "n_failed_lines": failed,
            "lost_share": lost,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost <= MOST_LOST),
            "cleaned": pa.array(texts, pa.string()),
        }
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts over its whole text, the verdict ``kept``, and the ``cleaned`` text.

    ``base_failed`` documents have fewer than 50 words, or more than half of
    their words in runs of three that recur in the text. Of the others, those
    go whose failed lines hold more than 30 % of the characters. ``cleaned`` is
    the text without its failed lines, of rejected documents as well. A null text
    has no words and fails; rows with equal ids are judged one by one.
    """
    rows = docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text")
    return rows.mapInArrow(
        _judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_failed_lines long, lost_share double, base_failed boolean, kept boolean, cleaned string",
    )


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return judge_documents(documents(spark, sf_dir)).drop("cleaned")
