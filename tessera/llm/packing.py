"""Packing of documents into training windows, each filled with texts that are lexically close.

Whole windows are cut from long documents first. What is left of each document
is packed with what a BM25 index finds for it: the index is split into shards of
bounded size, a seed takes its best unused neighbours until the window is full,
and the neighbour that no longer fits is cut, its rest staying available. The
terms are token ids, weighted by how many documents of the whole corpus have them.
Pieces are dealt to shards in the order of their rarest terms, so that texts with
much in common meet in a shard however many there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.buffers import blocks
from tessera.llm.tables import documents, stored

WINDOW = 2048
END_ID = 1
# Documents in a shard of the index; a shard takes a few times their ids in memory.
SHARD = 4096
QUERY_TERMS = 16
# A piece is dealt by so many of its rarest terms.
RARE_TERMS = 3
# Neighbours looked at for one that fits before the best is cut.
NEIGHBOURS = 32
K1, B = 1.2, 0.75
CACHED_WORDS = 1 << 20
# Pieces handed back to Spark at once.
PLACED_ROWS = 512
# Byte-level vocabularies write a byte without a visible Latin-1 character as one from 256 on, in order.
BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], range(256, 512)))
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACED = PIECE + ", sequence_id long, offset long"


class WordIds(dict):
    """Ids of words, as bytes, by the word; a word that is missing is encoded when asked for.

    The tokenizer never joins a letter or digit with the punctuation after it, so
    a word that ends a phrase is put together from two that are known. All that it
    does to a run of Latin-1 letters before merging their bytes is to lower their case.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merges = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?#$%&*")
        if len(core) < len(word) and core[-1:].isalnum():
            return self[core] + self[word[len(core) :]]
        plain = word.decode()
        if plain.isalpha() and max(plain) <= "\xff":
            shown = plain.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.merges.tokenize(shown)]
        else:
            ids = self.tokenizer.encode_batch_fast([plain], add_special_tokens=False)[0].ids
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]


class WordCoder:
    """Ids of texts by a tokenizer that drops white space, so that a word's ids don't depend on its neighbours."""

    def __init__(self, path: str):
        self.known = WordIds(Tokenizer.from_file(path))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text, its ids and then ``END_ID``."""
        end, found = np.array([END_ID], "<u4").tobytes(), []
        for text in texts:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            found.append(np.frombuffer(b"".join(map(self.known.__getitem__, (text or "").encode().split())) + end, "<u4"))
        return found


@lru_cache(2)
def word_coder(path: str) -> WordCoder:
    """One coder for each file and Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCoder(path)


def rare_terms(ids: np.ndarray) -> bytes:
    """The rarest terms of a piece as bytes that sort like numbers: a BPE vocabulary numbers its tokens by falling frequency."""
    return np.unique(ids)[: -RARE_TERMS - 1 : -1].astype(">u4").tobytes()


def _pieces(path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(path)
        for batch in blocks(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), coder.encode(batch.column("text").to_pylist())):
                for at in range(0, len(ids), window):
                    own = ids[at : at + window]
                    rows.append((doc_id, at, len(own), len(ids), own.tobytes(), rare_terms(own)))
            yield _batch(rows, "rare")

    return run


def _batch(rows: list[tuple], *more: str) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "ids", *more]
    kinds = [pa.binary() if n in ("ids", "rare") else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of this task's pieces have each id."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            own = np.unique(np.frombuffer(ids.as_buffer(), "<u4"))
            if own[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(own[-1]) + 1 - len(counts), np.int64)])
            counts[own] += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["term", "n"])


class Shard:
    """A BM25 index over some pieces of text."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.queries, own = [], []
        for ids in texts:
            terms, counts = np.unique(ids, return_counts=True)
            weights = rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(ids) / mean_length))
            self.queries.append(terms[np.argsort(-weights, kind="stable")[:QUERY_TERMS]])
            own.append((terms, weights))
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(terms) for terms, _ in own])
        terms, weights = (np.concatenate(c) for c in zip(*own))
        del own
        order = np.argsort(terms, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(rarity) + 1))

    def scores(self, seed: int) -> np.ndarray:
        out = np.zeros(len(self.queries))
        for term in self.queries[seed]:
            at = slice(self.starts[term], self.starts[term + 1])
            out[self.owner[at]] += self.weights[at]
        return out


def fill_windows(lengths: np.ndarray, shard: Shard, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (piece, first id, number of ids). All but the last are full; each id is in one of them."""
    used, free = np.zeros(len(lengths), np.int64), np.ones(len(lengths), bool)
    for seed in np.argsort(-lengths, kind="stable"):
        if not free[seed]:
            continue
        scores, row, room = shard.scores(seed), [], window
        piece = seed
        while piece is not None:
            take = min(room, lengths[piece] - used[piece])
            row.append((int(piece), int(used[piece]), int(take)))
            used[piece] += take
            free[piece] = used[piece] < lengths[piece]
            room -= take
            piece = None
            if room:
                left = np.flatnonzero(free)
                if len(left) > NEIGHBOURS:
                    left = left[np.argpartition(-scores[left], NEIGHBOURS)[:NEIGHBOURS]]
                if len(left):
                    left = left[np.argsort(-scores[left], kind="stable")]
                    fits = left[lengths[left] - used[left] <= room]
                    piece = fits[0] if len(fits) else left[0]
        yield row


def halved(row: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a window into parts whose lengths are powers of two, the largest first."""
    total = sum(n for *_, n in row)
    row = row[::-1]
    while total:
        room, part = 1 << (total.bit_length() - 1), []
        total -= room
        while room:
            piece, at, n = row.pop()
            take = min(n, room)
            part.append((piece, at, take))
            room -= take
            if take < n:
                row.append((piece, at + take, n - take))
        yield part


def _pack(rarity: np.ndarray, mean_length: float, window: int):
    """Packs the pieces of a partition, which is a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All texts are encoded by now, and the words known from that take as much memory as the index.
        word_coder.cache_clear()
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        del held
        rows = table.select(["doc_id", "start", "doc_tokens"]).to_pylist()
        texts = [np.frombuffer(x.as_buffer(), "<u4") for x in table.column("ids")]
        lengths = np.array([len(ids) for ids in texts])
        out, number = [], TaskContext.get().partitionId() << 32
        for full in fill_windows(lengths, Shard(texts, rarity, mean_length), window):
            for part in [full] if sum(n for *_, n in full) == window else halved(full):
                offset = 0
                for piece, at, n in part:
                    row = rows[piece]
                    out.append((row["doc_id"], row["start"] + at, n, row["doc_tokens"], texts[piece][at : at + n].tobytes(), 2 * number, offset))
                    offset += n
                number += 1
            if len(out) >= PLACED_ROWS:
                yield _batch(out, "sequence_id", "offset")
                out = []
        if out:
            yield _batch(out, "sequence_id", "offset")

    return run


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    A document is its ids and one end id; a null text is the end id alone.
    ``ids`` holds little-endian 32-bit numbers. Sequences have ``window`` ids,
    but the last of each shard is cut into powers of two, so that none needs
    padding. Rows with equal or null ids are packed one by one.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, window), PIECE + ", rare binary"), "token-pieces")
    full = pieces.where(F.col("length") == window).drop("rare")
    rests = pieces.where(F.col("length") < window)
    # At most one row for each id of the tokenizer reaches the driver.
    terms = rests.select("ids").mapInArrow(_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    count, mean_length = rests.agg(F.count("*"), F.avg("length")).first()
    rarity = np.zeros(max((r.term for r in terms), default=0) + 1)
    for r in terms:
        rarity[r.term] = np.log1p((count - r.n + 0.5) / (r.n + 0.5))
    shards = max(1, -(-count // SHARD))
    # Equal terms are split by id, so that no group of copies overfills a shard.
    dealt = rests.repartitionByRange(shards, "rare", F.xxhash64("doc_id", "start", "ids")).drop("rare")
    packed = dealt.mapInArrow(_pack(rarity, mean_length, window), PLACED)
    own = full.withColumn("sequence_id", 2 * F.monotonically_increasing_id() + 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.union(own)


def pack_corpus(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Every piece of every document, where it is packed, and a checksum of its ids. ``folder`` holds the tokenizers."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(documents(spark, sf_dir), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
