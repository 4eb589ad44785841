"""Language identification, word by word, in texts that may switch languages.

A linear-chain conditional random field labels each word. Its features are the
word itself, its affixes and its three-byte grams, hashed into one table of
weights; transitions say how likely the language changes between two words.
Forward-backward gives each word's probabilities, and their mean the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import LOWER, Spans, blocks, utf8, words
from tessera.llm.tables import documents, unit_share

UNKNOWN = "und"
TABLE_BITS = 16
# The model is fitted on excerpts of about so many texts for each language, of so many characters each.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 1500
STEPS = 60
# Words that forward-backward walks through one by one; stretches of this length run side by side.
STRETCH = 256


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the words of ``data``: the places of their features in the table of weights, and the word each belongs to."""
    spans, every = Spans(data), np.arange(len(starts))
    kinds = [(starts, ends), (starts, np.minimum(starts + 2, ends)), (starts, np.minimum(starts + 4, ends)), (np.maximum(ends - 3, starts), ends)]
    hashes = [spans.hashes(a, b) + np.uint64(k) for k, (a, b) in enumerate(kinds)]
    counts = np.maximum(ends - starts - 2, 0)
    owner = np.repeat(every, counts)
    at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes.append(spans.hashes(at, at + 3) + np.uint64(len(kinds)))
    places = (np.concatenate(hashes) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
    return places.astype(np.int64), np.concatenate([*[every] * len(kinds), owner])


def forward_backward(local: np.ndarray, begins: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels and the expected number of each transition.

    ``local`` (words, labels) and ``change`` (labels, labels) are positive
    factors; ``begins`` marks words that no transition leads to. All sequences
    are walked as one chain cut into equal stretches: a first walk finds how each
    stretch maps what comes in to what goes out, then all are walked at once.
    """
    n, k = local.shape
    width = -(-n // STRETCH)
    shape = (width, STRETCH)
    grid = np.concatenate([local, np.ones((width * STRETCH - n, k))]).reshape(*shape, k).transpose(1, 0, 2)
    fresh = np.concatenate([begins, np.ones(width * STRETCH - n, bool)]).reshape(shape).T[..., None]
    through = np.broadcast_to(np.eye(k), (width, k, k))
    for own, new in zip(grid, fresh):
        through = np.where(new[..., None], through.sum(2, keepdims=True), through @ change) * own[:, None, :]
        through = through / through.max((1, 2), keepdims=True)
    ahead, behind = np.ones((width + 1, k)), np.ones((width + 1, k))
    for s in range(width):
        step = ahead[s] @ through[s]
        ahead[s + 1] = step / step.sum()
    for s in range(width - 1, -1, -1):
        step = through[s] @ behind[s + 1]
        behind[s] = step / step.sum()
    forward, backward = np.empty_like(grid), np.empty_like(grid)
    state = ahead[:-1]
    for t in range(STRETCH):
        state = np.where(fresh[t], state.sum(1, keepdims=True), state @ change) * grid[t]
        state = state / state.sum(1, keepdims=True)
        forward[t] = state
    state = behind[1:]
    for t in range(STRETCH - 1, -1, -1):
        backward[t] = state
        state = state * grid[t]
        state = np.where(fresh[t], state.sum(1, keepdims=True), state @ change.T)
        state = state / state.sum(1, keepdims=True)
    forward, backward = (x.transpose(1, 0, 2).reshape(-1, k)[:n] for x in (forward, backward))
    both = forward * backward
    inner = np.flatnonzero(~begins)
    before, after = forward[inner - 1], local[inner] * backward[inner]
    total = ((before @ change) * after).sum(1, keepdims=True)
    return both / both.sum(1, keepdims=True), change * ((before / total).T @ after)


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def local_scores(self, places: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        columns = [np.bincount(owner, self.weights[places, k], n) for k in range(len(self.labels))]
        scores = np.stack(columns, 1)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60))

    def word_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> np.ndarray:
        local = self.local_scores(*features(data, starts, ends), len(starts))
        return forward_backward(local, begins, np.exp(self.transitions))[0]


def fit(texts: list[tuple[str, str]], steps: int = STEPS, seed: int = 5) -> LanguageModel:
    """Fit a model to (language, text) pairs by gradient ascent on the likelihood of the labels.

    The texts are cut into runs of up to 60 words, which are shuffled and
    joined to sequences, so that the model sees changes of language.
    """
    random = np.random.default_rng(seed)
    labels = sorted({lang for lang, _ in texts})
    runs = []
    for lang, text in texts:
        split, at = text.encode().split(), 0
        while at < len(split):
            size = int(random.integers(5, 60))
            runs.append((labels.index(lang), split[at : at + size]))
            at += size
    order = random.permutation(len(runs))
    gold = np.repeat([runs[i][0] for i in order], [len(runs[i][1]) for i in order]).astype(np.int64)
    data = LOWER[np.frombuffer(b" ".join(w for i in order for w in runs[i][1]), np.uint8)]
    starts, ends, _ = words(data, np.array([0, len(data)]))
    n, k = len(starts), len(labels)
    begins = np.arange(n) % 2000 == 0
    places, owner = features(data, starts, ends)
    model = LanguageModel(labels, np.zeros((1 << TABLE_BITS, k)), np.zeros((k, k)))
    inner = np.flatnonzero(~begins)
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[inner - 1], gold[inner]), 1)
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(steps):
        local = model.local_scores(places, owner, n)
        found, moves = forward_backward(local, begins, np.exp(model.transitions))
        miss = -found
        miss[np.arange(n), gold] += 1
        ascent = np.stack([np.bincount(places, miss[owner, j], 1 << TABLE_BITS) for j in range(k)], 1) - 0.1 * model.weights
        for value, step, square in ((model.weights, ascent, squares[0]), (model.transitions, seen - moves, squares[1])):
            square += step * step
            value += 0.3 * step / np.sqrt(square)
    return model


def labelled_sample(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """Excerpts, from anywhere in the text, of about ``texts`` rows for each language of ``docs`` (key, lang, text)."""
    docs = docs.where("lang is not null and text is not null")
    shares = {r.lang: texts / r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return []
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(s)) for lang, s in shares.items()])
    start = (unit_share("key", "place") * F.greatest(F.length("text") - chars, F.lit(0))).cast("int") + 1
    rows = docs.where(unit_share("key", "sample") < share).select("key", "lang", F.substring("text", start, F.lit(chars)).alias("text"))
    return [(r.lang, r.text) for r in sorted(rows.collect(), key=lambda r: (r.lang, r.key))]


def judge(batch: pa.RecordBatch, text: str, model: LanguageModel | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and number of words in other languages of each text in column ``text``."""
    data, offsets = utf8(batch.column(text))
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    langs, scores, n_other = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
    if model and len(starts):
        begins = np.zeros(len(starts), bool)
        begins[first[:-1][first[:-1] < len(starts)]] = True
        each = model.word_probabilities(data, starts, ends, begins)
        sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, 0)])
        for k, (a, b, body) in enumerate(zip(first[:-1], first[1:], batch.column(text).to_pylist())):
            if body and any(map(str.isalpha, body)):
                shares = (sums[b] - sums[a]) / (b - a)
                best = int(shares.argmax())
                langs[k], scores[k] = model.labels[best], min(1.0, max(0.0, shares[best]))
                n_other[k] = np.count_nonzero(each[a:b].argmax(1) != best)
    return langs, scores, n_other


def identify(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score, and how many words are in another language.

    ``score`` is the mean probability of the language over the text's words.
    Texts that are null or have no letter are ``und`` with score 0, as all are
    without a model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            columns = [batch.column("doc_id"), *map(pa.array, judge(batch, "text", model))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "n_other_words"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, n_other_words long")


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose language is found with a score of ``least`` or more; none without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            langs, scores, _ = judge(batch, text, model)
            yield batch.filter(pa.array((np.array(langs) != UNKNOWN) & (scores >= least)))

    return docs.mapInArrow(run, docs.schema)


def fit_documents(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages named in column ``lang`` of ``docs``; None if there are none."""
    sample = labelled_sample(docs.select(F.col("doc_id").alias("key"), "lang", "text"))
    return fit(sample) if sample else None


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, one in three."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen those held out."""
    docs = documents(spark, sf_dir)
    found = identify(docs, fit_documents(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "n_other_words")
