"""Packing of documents into as few training sequences as possible, certified by lower bounds.

Each task packs the texts that it has encoded by best-fit decreasing, some
thousands at a time. A dual-feasible function turns lengths into shares of a
sequence that never add up to more than one for lengths that fit into one, so
the sum of its shares bounds the number of sequences from below. Sequences that
such a bound certifies are final. The documents of all others are exchanged: new
groups are made of those of many groups, and packed again. What moves between
tasks is therefore little more than the last sequences of each group.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import blocks
from tessera.llm.packing import word_coder
from tessera.llm.tables import documents, stored

WINDOW = 2048
END_ID = 0
# Pieces packed together, and the ids that a task holds for them at most, but for a longer text.
GROUP = 16384
GROUP_IDS = 1 << 23
# Sequences that a group may have beyond its bound and still keep.
SLACK = 0.1
ROUNDS = 8
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"


@lru_cache(2)
def dual_feasible(window: int) -> np.ndarray:
    """Rows of shares by length, 0 to ``window``: for lengths that fit into one window, no row's shares exceed 1 in sum.

    The first row is the length's own share. Of the next, each counts lengths
    beyond ``window`` less a bound as whole windows, and those below the bound not
    at all. The last round a length up or down to a k-th of a window.
    """
    length = np.arange(window + 1)
    rows = [length / window]
    for bound in sorted({max(1, window * i // 64) for i in range(1, 33)}):
        rows.append(np.where(length > window - bound, 1.0, np.where(length < bound, 0.0, length / window)))
    for k in range(1, 33):
        exact = (k + 1) * length % window == 0
        rows.append(np.where(exact, length / window, (k + 1) * length // window / k))
    return np.array(rows)


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length its sequence and its place there, packed longest first into the fullest sequence with room."""
    sequence, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # The sequences by their room, and a number whose bits say for which room there are any.
    by_room, rooms, n = [[] for _ in range(window + 1)], 0, 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[at])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, n = window, n, n + 1
        sequence[at], place[at] = own, window - room
        if room > size:
            by_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return sequence, place


def certified(lengths: np.ndarray, sequence: np.ndarray, window: int, slack: float) -> np.ndarray:
    """For each sequence, whether it stays.

    The fullest sequences stay, as many as exceed the lower bound for their own
    documents by ``slack`` at most. A ``slack`` below 1 makes that number the
    least that can hold these documents.
    """
    n = int(sequence.max()) + 1
    fullest = np.argsort(-np.bincount(sequence, lengths, n), kind="stable")
    bound = np.zeros(n)
    for shares in dual_feasible(window):
        bound = np.maximum(bound, np.cumsum(np.bincount(sequence, shares[lengths], n)[fullest]))
    good = np.flatnonzero(np.arange(1, n + 1) - bound <= slack + 1e-9)
    stays = np.zeros(n, bool)
    stays[fullest[: good[-1] + 1 if len(good) else 0]] = True
    return stays


def _placed(rows: list[tuple], sequence: np.ndarray, place: np.ndarray, stays: np.ndarray, first: int, kind=pa.RecordBatch):
    """``rows`` (doc_id, piece, start, length, ids) with where they are, in the order of their sequences."""
    order = np.argsort(sequence, kind="stable")
    columns = [[rows[i][c] for i in order] for c in range(5)]
    columns += [first + sequence[order], place[order], ~stays[sequence[order]]]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "open"]
    return kind.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _encode_and_pack(path: str, window: int, group: int, slack: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = word_coder(path), np.array([END_ID], "<u4")
        # Sequences are numbered within the task, and tasks from 1 on; smaller numbers are left to later rounds.
        number, rows, held = (TaskContext.get().partitionId() + 1) << 36, [], 0

        def packed():
            lengths = np.array([r[3] for r in rows])
            sequence, place = best_fit(lengths, window)
            return _placed(rows, sequence, place, certified(lengths, sequence, window, slack), number), int(sequence.max()) + 1

        for batch in blocks(batches, "text"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text").to_pylist())):
                ids = np.concatenate([ids[:-1], end])
                rows += [
                    (doc_id, k, at, len(part := ids[at : at + window]), part.tobytes())
                    for k, at in enumerate(range(0, len(ids), window))
                ]
                held += len(ids)
                if len(rows) >= group or held >= GROUP_IDS:
                    done, n = packed()
                    yield done
                    number, rows, held = number + n, [], 0
        if rows:
            yield packed()[0]

    return run


def _pack_again(window: int, round_number: int, slack: float):
    def run(key, table):
        """Pack a group anew; if that takes no fewer sequences than before, the old ones stay for good."""
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        lengths = table.column("length").to_numpy()
        _, before = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)
        sequence, place = best_fit(lengths, window)
        if sequence.max() >= before.max():
            sequence, place = before, table.column("offset").to_numpy()
            stays = np.ones(int(before.max()) + 1, bool)
        else:
            stays = certified(lengths, sequence, window, slack)
        rows = list(zip(*(table.column(c).to_pylist() for c in ("doc_id", "piece", "start", "length", "ids"))))
        return _placed(rows, sequence, place, stays, -(((round_number + 1) << 26 | key[0].as_py()) << 32), pa.Table)

    return run


def pack_best_fit(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, group: int = GROUP, rounds: int = ROUNDS
) -> DataFrame:
    """The pieces of all documents: doc_id, piece, start, length, ids, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    A document is its ids and one end id; a null text is the end id alone. Only
    documents longer than ``window`` are cut, into pieces of that length and a
    last one. ``ids`` holds little-endian 32-bit numbers. Rows with equal or null
    ids are packed one by one. ``group`` pieces are packed at a time, and documents
    exchanged up to ``rounds`` times.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(texts.mapInArrow(_encode_and_pack(tokenizer, window, group, SLACK if rounds else math.inf), PLACED), "packed-texts")
    done = found.where("not open")
    for k in range(rounds):
        left = found.where("open")
        n = left.count()
        if not n:
            break
        groups = -(-n // group)
        # A sequence goes to one group as a whole, so that the group can tell whether it has improved.
        own = F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("part")
        slack = math.inf if groups == 1 or k == rounds - 1 else SLACK
        again = left.groupBy(own).applyInArrow(_pack_again(window, k, slack), PLACED)
        found = stored(again, "exchanged-texts")
        done = done.union(found.where("not open"))
    return done.drop("open")


def pack_few_sequences(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Every piece of every document, its sequence and a checksum of its ids. ``folder`` holds the tokenizers."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = pack_best_fit(documents(spark, sf_dir), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
