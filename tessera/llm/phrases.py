"""Phrases that occur together more often than their parts would suggest, by language.

Frequent phrases are mined by partitions. Each shard of texts is mined whole, at
a support lowered to its share of all text: a phrase that is frequent overall is
frequent in at least one shard. The union of what the shards find is then counted
exactly over all texts. Phrases of one and two words are mined first, so that
longer ones are looked for only where all their pairs may be frequent.

While candidates are sought, hashes of 64 bits stand for phrases, and a bit map of
fixed size for the union of the shards. Two phrases that share a bit only cost a
count more. Counts of different tasks are added up under the phrases' texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.buffers import LOWER, Spans, blocks, mix, utf8, words
from tessera.llm.tables import documents, stored

LONGEST = 5
SUPPORT = 100
TOP = 2000
UNKNOWN = "und"
# Text mined at once, and text counted at once, but for a longer one; arrays take some ten and twenty times as much.
SHARD_BYTES = 1 << 25
COUNTED_BYTES = 1 << 24
PARSED_BYTES = 1 << 22
HASHED_BYTES = 1 << 20
# Bits of the map of candidates: 16 MB, whatever the input.
MAP_BITS = 1 << 27
BLANK = np.isin(np.arange(256), [9, 32])
BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])


class Shard:
    """The words of some texts: places, hashes, and whether a word is followed by another of its piece."""

    def __init__(self, rows: pa.Table):
        self.lang = rows.column("lang").combine_chunks()
        data, offsets = utf8(rows.column("text").cast(pa.large_string()).combine_chunks())
        self.data = LOWER[data]
        starts, ends, self.first = words(self.data, offsets, BLANK | BREAK)
        self.starts, self.ends = starts.astype(np.int32), ends.astype(np.int32)
        self.own = np.empty(len(self.starts), np.uint64)
        begin = 0
        while begin < len(self.own):
            base = self.starts[begin]
            stop = max(begin + 1, int(np.searchsorted(self.starts, base + HASHED_BYTES)))
            part = Spans(self.data[base : self.ends[stop - 1]])
            self.own[begin:stop] = part.hashes(self.starts[begin:stop] - base, self.ends[begin:stop] - base)
            begin = stop
        breaks = np.flatnonzero(BREAK[self.data]).astype(np.int32)
        self.followed = np.zeros(len(self.own), bool)
        self.followed[:-1] = np.searchsorted(breaks, self.ends[:-1]) == np.searchsorted(breaks, self.starts[1:])
        lasts = self.first[1:] - 1
        self.followed[lasts[lasts >= 0]] = False
        seeds = rows.column("seed").to_numpy().astype(np.int64).view(np.uint64)
        self.single = mix(self.own ^ np.repeat(seeds, np.diff(self.first)))

    def texts(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin ``at``, joined by single spaces."""
        starts, ends = self.starts[at].astype(np.int64), self.ends[at + length - 1].astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        found = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[source])])
        return pc.replace_substring_regex(found, "[ \t]+", " ") if length > 1 else found

    def langs(self, at: np.ndarray) -> pa.Array:
        return self.lang.take(pa.array(np.searchsorted(self.first, at, side="right") - 1))


def walk(own: np.ndarray, single: np.ndarray, followed: np.ndarray, longest: int, choose: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Call ``choose(length, places, hashes)`` for the phrases of 1 to ``longest`` words; it says which may grow.

    ``own`` are the hashes of the words, ``single`` the same by language. A phrase is
    looked at only if both phrases in it that are a word shorter may grow.
    """
    at, keys = np.arange(len(own), dtype=np.int32), single
    for length in range(1, longest + 1):
        if not len(at):
            return
        good = choose(length, at, keys)
        at, keys = at[good], keys[good]
        # Both a phrase and the one that begins a word later, with no break at the end.
        pair = np.flatnonzero((np.diff(at) == 1) & followed[at[:-1] + length - 1]) if len(at) else at
        at, keys = at[pair], keys[pair]
        keys = mix(keys ^ (own[np.minimum(at + length, len(own) - 1)] * np.uint64(2 * length + 1)))


def hashed(rows: pa.Table) -> list[np.ndarray]:
    """``own``, ``single`` and ``followed`` of all words of ``rows``, without their texts."""
    parts = []
    for block in blocks(rows.to_batches(), "text", PARSED_BYTES):
        part = Shard(pa.Table.from_batches([block]))
        parts.append((part.own, part.single, part.followed))
    return [np.concatenate(column) for column in zip(*parts)]


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, pa.Table]]:
    """Join ``batches`` to tables of about ``most`` bytes of text, each with its size."""
    held, size = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        begin = 0
        while begin < batch.num_rows:
            ends = np.cumsum(sizes[begin:])
            n = max(1, int(np.searchsorted(ends, most - size, side="right")))
            held.append(batch.slice(begin, n))
            size, begin = size + int(ends[n - 1]), begin + n
            if size >= most or begin < batch.num_rows:
                yield size, pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield size, pa.Table.from_batches(held)


def groups_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of equal ``keys`` side by side, where each group begins in it, and the groups' sizes."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return order, begins, np.diff(np.append(begins, len(keys)))


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(MAP_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _mine(shortest: int, longest: int, support: int, total: int, known):
    """Rows (key, extra): the hash of each locally frequent phrase, and by how much it passes what any phrase might have.

    A row without a key says how often a phrase may occur in the shard without being found there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8) if known else None
        for size, rows in shards(batches, SHARD_BYTES):
            least = max(1, -(-support * size // total))
            found = [(np.zeros(1, np.uint64), np.array([least - 1]))]

            def choose(length, at, keys):
                if length < shortest:
                    return in_map(bits, keys)
                order, begins, counts = groups_of(keys)
                often = counts >= least
                found.append((keys[order[begins[often]]], counts[often] - least + 1))
                good = np.zeros(len(keys), bool)
                good[order] = np.repeat(often, counts)
                return good

            walk(*hashed(rows), longest, choose)
            keys, extra = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64), mask=np.arange(len(keys)) == 0), pa.array(extra)], names=["key", "extra"])

    return run


def _count(longest: int, known):
    """How often each candidate occurs in a shard, and under an empty phrase how many words there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        for _, rows in shards(batches, COUNTED_BYTES):
            shard = Shard(rows)
            whole = pa.table({"lang": shard.lang, "n": np.diff(shard.first)}).group_by("lang").aggregate([("n", "sum")])
            found = [(whole["lang"].combine_chunks(), pa.array([""] * len(whole), pa.large_string()), whole["n_sum"].combine_chunks())]

            def choose(length, at, keys):
                good = in_map(bits, keys)
                own = np.flatnonzero(good)
                if len(own):
                    order, begins, counts = groups_of(keys[own])
                    first = at[own[order[begins]]]
                    found.append((shard.langs(first), shard.texts(first, length), pa.array(counts)))
                return good

            walk(shard.own, shard.single, shard.followed, longest, choose)
            for lang, phrase, n in found:
                yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), phrase.cast(pa.string()), n], names=["lang", "phrase", "n"])

    return run


def _candidate_bits(found: DataFrame, support: int) -> np.ndarray:
    """The bit map of all phrases that may occur ``support`` times, going by what was ``found`` in the shards."""
    unseen = found.where("key is null").agg(F.sum("extra")).first()[0] or 0
    likely = found.where("key is not null").groupBy("key").agg(F.sum("extra").alias("extra")).where(F.col("extra") >= support - unseen)
    bit = F.col("key").bitwiseAND(MAP_BITS - 1) + 1
    parts = likely.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for r in parts.collect():
        bits[(r.part - 1) * 4096 : r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase and n: the exact count of each phrase of up to ``longest`` words that a language has ``support`` times.

    Letters A-Z are lowered. Phrases don't reach across punctuation or line ends;
    their words are joined by single spaces. The empty phrase counts all words of
    a language. Null texts have no words; texts without a language are ``und``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("seed", F.xxhash64("lang"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    known = None
    for shortest, longest_now in ((1, min(2, longest)), (3, longest)):
        if shortest <= longest_now:
            found = stored(rows.mapInArrow(_mine(shortest, longest_now, support, total, known), "key long, extra long"), "shard-phrases")
            bits |= _candidate_bits(found, support)
            known = spark.sparkContext.broadcast(bits.tobytes())
    counts = rows.mapInArrow(_count(longest, known), "lang string, phrase string, n long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("phrase") == "") | (F.col("n") >= support)), "frequent-phrases")


def scored_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of all phrases of two words or more that aren't part of an equally frequent one.

    A phrase is as good as its weakest cut in two: a * n / (l * r), in thousandths,
    for a phrase of ``a`` occurrences, parts of ``l`` and ``r``, and ``n`` words.
    """
    words_of = F.split("phrase", " ")

    def part(begin, n):
        return F.array_join(F.slice("words", begin, n), " ")

    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", words_of.alias("words"), F.col("n").alias("a"))
    size = F.size("words")
    # No longer phrase is more frequent than its parts, so an equally frequent one shows one word further on already.
    inner = phrases.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
    own = phrases.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    top, bottom = (1000 * wide["a"]).cast("decimal(19,0)") * wide["n"], wide["l"] * wide["r"]
    cuts = cuts.withColumn("top", top.cast("decimal(38,0)")).withColumn("bottom", bottom.cast("decimal(38,0)"))
    weakest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents, with rank, counts and score."""
    found = scored_phrases(frequent_phrases(documents(spark, sf_dir)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= TOP)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
