"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents. The model starts as the unigram
model of these counts and learns from every training document once, in rounds:
in each, all tasks learn from their part at once, and then their weights are
averaged. Words beyond its vocabulary are told apart by their endings, and within an ending by their counts,
so that every text has a proper probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import LOWER, Spans, blocks, utf8, words
from tessera.llm.gru import WINDOW, Model, average
from tessera.llm.tables import documents, stored

CLASSES, CLASS_SIZE, ENDINGS = 32, 32, 32
# Words whose counts every task gets as a table; the counts of the others are joined.
COMMON_WORDS = 1 << 18
# So often are the weights averaged while learning; each training document belongs to one round.
ROUNDS = 4
# Texts that a task learns from side by side.
STREAMS = 256
END = np.uint64(0x5EED)


def word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and text ends (A-Z in lower case), the ending class of each, and the place of each text's first."""
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    spans = Spans(data)
    place = np.arange(len(starts)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = np.full(len(starts) + len(first) - 1, END)
    kinds = np.zeros(len(keys), np.int64)
    keys[place] = spans.hashes(starts, ends)
    kinds[place] = (spans.hashes(np.maximum(ends - 2, starts), ends) % np.uint64(ENDINGS)).astype(np.int64)
    return keys, kinds, first + np.arange(len(first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", 4 << 20):
        parts = [np.concatenate(x) for x in zip(*(word_keys(part)[:2] for part in blocks(iter([batch]), "text")))]
        keys, at, n = np.unique(parts[0], return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(parts[1][at].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"]
        )


@dataclass
class Lexicon:
    """Counts over the training documents: of the most common words, of all, and of the rare words by ending."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    total: int
    distinct: int
    rare_totals: np.ndarray
    rare_distinct: np.ndarray

    def look_up(self, keys: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its model token, and its count or -1 if it isn't common."""
        each, back = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, each), len(self.keys) - 1)
        known = self.keys[at] == each
        tokens = np.where(known, self.tokens[at], -1)[back]
        return np.where(tokens < 0, CLASSES * CLASS_SIZE + kinds, tokens), np.where(known, self.counts[at], -1)[back]


def lexicon(counts: DataFrame) -> tuple[Lexicon, Model]:
    """The lexicon for ``counts`` (word, ending, n), and the model that repeats its shares."""
    # A table of how many words have each count gives the least count of a common word.
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).select("n", "count").limit(COMMON_WORDS).collect()
    least, so_far = 0, 0
    for row in sizes:
        so_far += row["count"]
        if so_far > COMMON_WORDS:
            break
        least = row.n
    table = counts.where(F.col("n") >= max(least, 1)).toArrow() if least else counts.limit(0).toArrow()
    keys = table.column("word").to_numpy().view(np.uint64)
    n, kinds = table.column("n").to_numpy(), table.column("ending").to_numpy()
    rank = np.lexsort((keys, -n))
    frequent = rank[: CLASSES * CLASS_SIZE]
    tokens = np.full(len(keys), -1)
    tokens[frequent] = np.arange(len(frequent))
    totals, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row.ending], distinct[row.ending] = row.n, row.v
    total, v = int(totals.sum()), int(distinct.sum())
    np.subtract.at(totals, kinds[frequent], n[frequent])
    np.subtract.at(distinct, kinds[frequent], 1)
    words_in = np.full(CLASSES * CLASS_SIZE, 0.01)
    words_in[: len(frequent)] = n[frequent]
    words_in = words_in.reshape(CLASSES, CLASS_SIZE)
    shares = np.concatenate([words_in.sum(1), totals + 0.5 * (distinct + 1)])
    order = np.argsort(keys)
    if not len(keys):
        keys, n, tokens, order = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, -1), np.zeros(1, np.int64)
    own = Lexicon(keys[order], n[order], tokens[order], total, v, totals, distinct)
    return own, Model(shares / shares.sum(), words_in / words_in.sum(1, keepdims=True))


def _learn(own: Lexicon, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(own.look_up(np.array([END]), np.zeros(1, np.int64))[0][0])
        seen = 0
        for batch in blocks(batches, "text", 4 << 20):
            parts = [own.look_up(*word_keys(part)[:2])[0] for part in blocks(iter([batch]), "text")]
            stream = np.concatenate([[end], *parts])
            model.train(stream, end, min(STREAMS, max(1, len(stream) // WINDOW)))
            seen += len(stream)
        if seen:
            yield _model_row((float(seen), model.weights))

    return run


def _model_row(model: tuple[float, dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mean = average(pickle.loads(x.as_py()) for batch in batches for x in batch.column("model"))
    if mean:
        yield _model_row(mean)


def train(docs: DataFrame, own: Lexicon, model: Model, rounds: int = ROUNDS) -> Model:
    """Let the tasks learn from all of ``docs`` (key, text), a part of them in each round, and average what they learned in a tree."""
    for n in range(rounds):
        chosen = docs.where(F.pmod(F.xxhash64("key"), F.lit(rounds)) == n).select("text")
        rows = stored(chosen.mapInArrow(_learn(own, model), "model binary"), "models")
        parts = rows.count()
        while parts > 1:
            parts = -(-parts // 32)
            rows = stored(rows.repartition(parts).mapInArrow(_average, "model binary"), "models")
            parts = rows.count()
        for row in rows.collect():
            model.weights = pickle.loads(row.model)[1]
    return model


def _score(own: Lexicon, model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(own.look_up(np.array([END]), np.zeros(1, np.int64))[0][0])
        base = np.log10(own.total + 0.5 * (own.distinct + 1))
        rare = np.log10(own.rare_totals + 0.5 * (own.rare_distinct + 1))
        for batch in blocks(batches, "text", 4 << 20):
            texts, rows = [], []
            for part in blocks(iter([batch]), "text"):
                keys, kinds, first = word_keys(part)
                tokens, counts = own.look_up(keys, kinds)
                outside = tokens >= CLASSES * CLASS_SIZE
                logs = np.log10(np.maximum(counts, 0) + 0.5) * (counts >= 0)
                sums = np.stack([logs - base, np.where(outside, logs - rare[kinds], 0), counts > 0])
                sums = np.concatenate([np.zeros((3, 1)), np.cumsum(sums, 1)], 1)[:, first]
                unknown = np.flatnonzero(counts < 0)
                borders = np.searchsorted(unknown, first)
                texts += np.split(tokens, first[1:-1])
                rows.append((np.diff(first), np.diff(sums), np.diff(borders), keys[unknown]))
            sizes, sums, rest, keys = (np.concatenate(x, -1) for x in zip(*rows))
            found = model.score(texts, end) / np.log(10)
            ends = np.concatenate([[0], np.cumsum(rest)]).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(sums[2].astype(np.int64)),
                "base_score": pa.array(sums[0]),
                "score": pa.array(found + sums[1]),
                "rest": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its whole text by a model of ``training``.

    Tokens are words, A-Z in lower case, and one end for each text; a null text
    is its end alone. Columns: doc_id, n_tokens, n_known (tokens that training
    has), train_tokens, base_score (by the unigram model with half a count added
    to each word and to one unseen) and score. Words are told apart by 64-bit
    hashes. Without training texts all words are equally unknown.
    """
    learn = training.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))
    counts = learn.select("text").mapInArrow(_count, "word long, ending int, n long")
    counts = stored(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    own, model = lexicon(counts)
    model = train(learn, own, model)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>"
    # A number of its own ties each row to its rare words, as ids may repeat.
    scored = stored(rows.mapInArrow(_score(own, model), schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rest = rest.join(counts.select("word", "n"), "word", "left")
    added = rest.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rest").join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(own.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score of every document by a model of four fifths of them."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
