"""Removal of every passage of a given length that also stands elsewhere in the corpus.

A suffix array of a whole corpus fits no task, so the corpus is first cut into
pieces that can be sorted apart. In each window of ``length`` bytes, the part
with the smallest hash is its anchor. Equal windows have equal anchors, so that
only windows with an anchor that occurs twice can repeat, and windows with
different anchors never need to meet. Neighbouring windows with one anchor form a run.
Runs of equal bytes repeat as a whole, which counting shows; the others are
gathered by anchor and sorted as suffixes, and the common prefixes of neighbours
tell which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import Spans, blocks, utf8
from tessera.llm.suffix_sort import common_prefixes, suffix_order
from tessera.llm.tables import documents, stored

LENGTH = 400
# Suffixes are sorted in buffers of about so many bytes.
BUFFER = 1 << 18
# More texts than this around one anchor are compared window by window instead, over many tasks.
CROWD = 2000
PLACE_BITS = np.uint64(28)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: row, first and last start, and hashes of the anchor and of the run's bytes."""
    part = max(1, length // 4)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    spans = Spans(data)
    hashes = spans.windows(part)
    wide = length - part + 1
    # The place fills the low bits, so that the smallest number also tells where it stands, the leftmost if equal.
    # Worked out in place, as each of these arrays takes eight times the text's size.
    behind = np.full(len(hashes) + -len(hashes) % wide, np.iinfo(np.uint64).max, np.uint64)
    ranked = behind[: len(hashes)]
    np.right_shift(hashes, PLACE_BITS, out=ranked)
    ranked <<= PLACE_BITS
    ranked |= np.arange(len(hashes), dtype=np.uint64)
    ahead = behind.copy()
    for table in (behind.reshape(-1, wide), ahead.reshape(-1, wide)[:, ::-1]):
        np.minimum.accumulate(table, axis=1, out=table)
    n = len(data) - length + 1
    place = np.minimum(ahead[:n], behind[wide - 1 : wide - 1 + n], out=ahead[:n])
    place &= (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    place = place.view(np.int64)
    del behind, ranked, table
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[length - 1 :]
    fresh = np.ones(n + 1, bool)
    fresh[1:-1] = (place[1:] != place[:-1]) | (row[1:n] != row[: n - 1]) | ~inside[:-1]
    first = np.flatnonzero(fresh[:-1] & inside)
    closes = fresh[1:].copy()
    closes[:-1] |= ~inside[1:]
    last = np.flatnonzero(closes & inside)
    return row[first], first, last, hashes[place[first]], spans.hashes(first, last + length)


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            row, first, last, anchor, digest = anchored_runs(data, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(first - offsets[row]),
                    pa.array(last + length - offsets[row]),
                    pa.array(anchor.view(np.int64)),
                    pa.array(digest.view(np.int64)),
                ],
                names=["doc_id", "low", "high", "anchor", "digest"],
            )

    return run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes of the wanted runs out of their texts."""
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        runs = batch.column("runs")
        owner = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
        runs = runs.flatten()
        low, high = (runs.field(k).to_numpy() for k in ("low", "high"))
        bodies = [data[a:b].tobytes() for a, b in zip(offsets[owner] + low, offsets[owner] + high)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), *(runs.field(k) for k in ("low", "anchor", "single", "crowded")), pa.array(bodies, pa.binary())],
            names=["doc_id", "low", "anchor", "single", "crowded", "body"],
        )


def repeated_starts(bodies: list[bytes], length: int) -> list[np.ndarray]:
    """For each of ``bodies``, the starts of its windows that stand a second time in any of them."""
    data = np.frombuffer(b"".join(bodies), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(bodies)), sizes)
    whole = np.arange(len(data)) - begins[row] <= sizes[row] - length
    order = suffix_order(data, length)
    order = order[whole[order]]
    equal = common_prefixes(data, order, length) >= length
    found = np.zeros(len(data), bool)
    found[order[:-1][equal]] = True
    found[order[1:][equal]] = True
    return [np.flatnonzero(found[a : a + n]) for a, n in zip(begins, sizes)]


def _sorted_matches(length: int):
    def spans(held: list[tuple]) -> pa.RecordBatch:
        out = []
        for (doc_id, low, single, _), starts in zip(held, repeated_starts([h[3] for h in held], length)):
            if single and len(starts):
                breaks = np.flatnonzero(np.diff(starts) > 1)
                firsts, lasts = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
                out += [(doc_id, low + int(a), low + int(b) + length) for a, b in zip(firsts, lasts)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None
        for batch in batches:
            for doc_id, low, now, single, body in zip(*(c.to_pylist() for c in batch.columns)):
                if now != anchor and size >= BUFFER:
                    yield spans(held)
                    held, size = [], 0
                anchor = now
                held.append((doc_id, low, single, body))
                size += len(body)
        if held:
            yield spans(held)

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "body", 1 << 16):
            data, offsets = utf8(batch.column("body"))
            counts = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts, spans = offsets[row] + shift, Spans(data)
            half = length // 2
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(batch.column("low").to_numpy()[row] + shift),
                    pa.array(spans.hashes(starts, starts + length).view(np.int64)),
                    pa.array(spans.hashes(starts, starts + half).view(np.int64)),
                ],
                names=["doc_id", "low", "h1", "h2"],
            )

    return run


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """For ``texts`` (doc_id, text): doc_id and spans, the (low, high) byte ranges that stand elsewhere; they may overlap."""
    runs = stored(texts.mapInArrow(_runs(length), "doc_id long, low long, high long, anchor long, digest long"), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed"))
    anchors = stored(anchors.where("n > 1").drop("n"), "anchors")
    runs = stored(runs.join(anchors, "anchor"), "anchored-runs")
    place = F.min(F.struct("doc_id", "low", "high")).alias("place")
    bodies = stored(runs.groupBy("anchor", "digest", "mixed").agg(F.count("*").alias("n"), place), "run-bodies")
    copied = runs.join(bodies.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("doc_id", "low", "high")

    mixed = bodies.where("mixed").select("anchor", "place.*", (F.col("n") == 1).alias("single"))
    crowds = stored(mixed.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded")), "crowds")
    mixed = mixed.join(crowds, "anchor", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "anchor", "single", "crowded")).alias("runs"))
    schema = "doc_id long, low long, anchor long, single boolean, crowded boolean, body binary"
    pieces = stored(texts.join(wanted, "doc_id").mapInArrow(_pieces, schema), "pieces")

    sorting = pieces.where("not crowded").select("doc_id", "low", "anchor", "single", "body")
    sorting = sorting.repartition("anchor").sortWithinPartitions("anchor")
    matched = sorting.mapInArrow(_sorted_matches(length), "doc_id long, low long, high long")
    windows = pieces.where("crowded").mapInArrow(_windows(length), "doc_id long, low long, h1 long, h2 long")
    twice = stored(windows.groupBy("h1", "h2").count().where("count > 1").drop("count"), "crowded-windows")
    crowded = windows.join(twice, ["h1", "h2"]).select("doc_id", "low", (F.col("low") + length).alias("high"))
    found = copied.union(matched).union(crowded)
    return found.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        rows = []
        for k, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[k] : offsets[k + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            for span in spans or ():
                change[span["low"]] += 1
                change[span["high"]] -= 1
            gone = np.cumsum(change)[:-1] > 0
            rows.append((len(text), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), text[~gone].tobytes()))
        sizes, removed, spans, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: row (its other columns), n_bytes, n_removed, n_spans and kept, the bytes that are left.

    A byte goes if it lies in ``length`` bytes that also start at any other
    place, in the same text or another; all copies go, overlaps count, and
    passages never cross from one text into the next. Null counts as empty.
    Ids are whole numbers and distinct; rows without an id are kept whole.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(texts.where("doc_id is not null"), length)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.join(spans, "doc_id", "left").select("row", "text", "spans")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_cut, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def kept_text() -> Column:
    """The bytes that are left as text, without parts of characters at the edges of what was cut."""
    left = F.try_validate_utf8(F.col("kept").cast("string"))
    return F.when(left.isNotNull(), left).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; all rows and other columns stay.

    A character of which a passage's edge takes a part goes as a whole.
    """
    cut = cut_repeated_passages(docs, doc_id, text, length)
    return cut.select(*[(kept_text() if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def deduplicate_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that stand elsewhere too."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return cut_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), kept_text().alias("text")
    )
