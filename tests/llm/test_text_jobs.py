"""Encoding, packing, scoring and judging of texts."""

import base64
import gzip
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import archives, byte_bpe, gru, language, lm_score, packing, quality
from tests.llm.conftest import prose

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference_encoding():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_any_cut_of_a_text_is_mended(reference_encoding):
    coder, pick = byte_bpe.Coder(RANKS, leaf=1), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choices(["'", "r", "e", "l", "s", " ", "  ", "\n", "1", "é", "!", "　", " x", "🙂"], k=pick.randrange(14)))
        ids = coder.encode(text)
        assert ids == reference_encoding.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_encoded_digests(corpus, texts, reference_encoding):
    for row in byte_bpe.encode_texts(corpus, RANKS, with_ids=True).collect():
        text = texts[row.doc_id] or ""
        ids = reference_encoding.encode_ordinary(text)
        assert (row.n_tokens, row.ids) == (len(ids), ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_shard_is_packed_without_the_known_words_and_handed_back_in_parts(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    packing.word_coder(WORDS)
    pieces = packing._batch([(i, 0, 3, 3, np.array([i % 7 + 2, 9, 1], "<u4").tobytes()) for i in range(2000)])
    found = list(packing._pack(np.ones(10), 3.0, 8)(iter([pieces])))
    assert packing.word_coder.cache_info().currsize == 0
    assert sum(map(len, found)) >= 2000 and max(map(len, found)) < packing.PLACED_ROWS + 8


@pytest.mark.parametrize("window", [2048, 64])
def test_packing_holds_every_id_once_without_padding(corpus, texts, window):
    tokenizer = Tokenizer.from_file(WORDS)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(corpus, WORDS, window=window).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist() == ids
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= window and total & (total - 1) == 0


def test_neighbours_meet_among_many_pieces(spark):
    """Each of 40 texts made up for the test has a partner that shares most of its words, among 50,000 others."""
    pick = random.Random(5)
    known = Tokenizer.from_file(WORDS).get_vocab()
    vocabulary = sorted(w for w in known if w.isascii() and w.isalpha() and len(w) > 3)

    def text(n):
        return [vocabulary[int(len(vocabulary) * pick.random() ** 3)] for _ in range(n)]

    planted = [text(24) for _ in range(40)]
    rows = [(2 * k + side, " ".join(words[3 * side :] + text(3))) for k, words in enumerate(planted) for side in (0, 1)]
    rows += [(k, " ".join(text(8))) for k in range(100, 50_100)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), WORDS, window=128)
    where = defaultdict(set)
    for r in packed.where("doc_id < 80").collect():
        where[r.doc_id].add(r.sequence_id)
    together = sum(bool(where[2 * k] & where[2 * k + 1]) for k in range(40))
    assert together >= 20


def test_words_coded_one_by_one_give_the_ids_of_the_whole_text():
    coder, tokenizer = packing.WordCoder(WORDS), Tokenizer.from_file(WORDS)
    letters = " ".join(f"{chr(i)}x {chr(i)}{chr(i)}." for i in range(33, 700))
    odd = ["It's. dog's, I'll! 's. 't,", "1.5, 2.$$$ ... ?!a?!", "H\u0331. E\u0301 \u0301a \u0391\u03a3.", "<|endoftext|>. x<|endoftext|>,y", "a\u00a0b. c\x1c.", ""]
    for text in [letters, *odd]:
        assert coder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_a_seed_takes_the_neighbour_with_its_rare_terms():
    texts = [np.array(x) for x in ([1, 2, 3, 9, 9], [1, 4, 5, 6], [1, 7, 9, 8], [1, 4, 5, 7])]
    shard = packing.Shard(texts, np.array([0, 0.1, 1, 1, 1, 1, 1, 1, 1, 2]), 4.0)
    scores = shard.scores(0)
    assert scores[2] > scores[1] and scores[2] > scores[3]


def test_base_score_counts_and_proper_probabilities(spark, corpus, texts):
    training = corpus.where("doc_id % 3 != 1")
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, s in enumerate(split) if i % 3 != 1 for w in s)
    total, distinct = sum(counts.values()), len(counts)
    for r in lm_score.score_texts(corpus, training).collect():
        own = split[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_the_model_learns_from_every_training_document(corpus):
    class Counting:
        weights = {"tokens": np.zeros(1)}

        def train(self, stream, end, streams):
            self.weights = {"tokens": self.weights["tokens"] + len(stream) - 1}

    one = np.zeros(1, np.int64)
    own = lm_score.Lexicon(one.astype(np.uint64), one, one - 1, 0, 0, one, one)
    docs = corpus.selectExpr("doc_id as key", "text").coalesce(1)
    tokens = sum(len((r.text or "").encode().split()) + 1 for r in docs.collect())
    assert lm_score.train(docs, own, Counting()).weights["tokens"] == tokens


def small_model():
    pick = np.random.default_rng(0)
    model = gru.Model(np.full(5, 0.2), np.full((3, 4), 0.25))
    # Double precision, for the comparison with finite differences.
    model.weights = {k: pick.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    return model


def test_gradients_agree_with_finite_differences():
    pick, model = np.random.default_rng(1), small_model()
    x, y, state = pick.integers(0, 14, (6, 3)), pick.integers(0, 14, (6, 3)), pick.normal(0, 0.3, (3, gru.HIDDEN))

    def total():
        state_after = [state]
        out = 0.0
        for inputs, targets in zip(x, y):
            states, _ = model.walk(state_after[-1], inputs[None])
            state_after.append(states[0])
            out += model.log_likelihood(states[0].astype(np.float64), targets)[0].sum()
        return out

    grads = model.gradients(state, x, y)[1]
    for name, values in model.weights.items():
        at = (x[2, 1], 3) if name == "input" else tuple(n // 2 for n in values.shape)
        old = values[at]
        values[at] = old + 1e-3
        above = total()
        values[at] = old - 1e-3
        slope = (above - total()) / 2e-3
        values[at] = old
        assert slope == pytest.approx(grads[name][at], rel=1e-2, abs=1e-4)


def test_next_word_probabilities_sum_to_one_and_windows_carry_the_state():
    model = small_model()
    states = np.random.default_rng(2).normal(0, 1, (1, gru.HIDDEN))
    # 12 frequent words and 2 classes of rare ones.
    total = sum(math.exp(model.log_likelihood(states, np.array([t]))[0][0]) for t in range(14))
    assert total == pytest.approx(1)
    text = np.arange(100) % 14
    steps, _ = model.walk(np.zeros((1, gru.HIDDEN), np.float32), np.append(0, text[:-1])[:, None])
    whole = model.log_likelihood(steps[:, 0], text)[0].sum()
    assert model.score([text[:7], text], 0)[1] == pytest.approx(whole, rel=1e-4)


def test_forward_backward_as_over_all_labellings():
    pick = np.random.default_rng(4)
    local, change = pick.random((6, 2)) + 0.1, pick.random((2, 2)) + 0.1
    begins = np.array([True, False, False, True, False, False])
    weights = {}
    for code in range(64):
        path = [code >> t & 1 for t in range(6)]
        weight = math.prod(local[t, path[t]] * (1 if begins[t] else change[path[t - 1], path[t]]) for t in range(6))
        weights[tuple(path)] = weight
    total = sum(weights.values())
    each, moves = language.forward_backward(local, begins, change)
    for t in range(6):
        assert each[t, 1] == pytest.approx(sum(w for p, w in weights.items() if p[t]) / total)
    expected = sum(w for p, w in weights.items() for t in range(1, 6) if not begins[t] and p[t - 1 : t + 1] == (0, 1)) / total
    assert moves[0, 1] == pytest.approx(expected)


def test_languages_of_unseen_and_switching_texts(spark):
    """Two invented languages with syllables of their own."""
    def text(lang, seed, n=60):
        pick = random.Random(f"{lang}{seed}")
        parts = {"aa": ["ka", "ro", "min"], "bb": ["shu", "vel", "oor"]}[lang]
        return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(n))

    model = language.fit([(lang, text(lang, k)) for lang in ("aa", "bb") for k in range(30)], steps=20)
    rows = [(1, text("aa", 99)), (2, text("bb", 99)), (3, text("aa", 98, 80) + " " + text("bb", 98, 20)), (4, None), (5, " 12 !"), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[1].score > 0.95 and got[4].score == 0 and 15 <= got[3].n_other_words <= 25
    assert {r.doc_id for r in language.keep_identified(docs, model, 0.3).collect()} == {1, 2, 3}
    assert language.keep_identified(docs, None, 0.3).count() == 0


def test_quality_counts_and_verdicts(spark):
    clean = prose(21, 200)
    menu = " | ".join(prose(22, 80).replace("\n", " ").split())
    rows = [(1, clean), (2, menu), (3, None), (4, "word " * 80), (5, clean + "\n" + "All rights reserved."), (6, "ÉA b|\nÉA b|\n\n")]
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 7)] == [True, False, False, False, True, False]
    assert [got[i].base_failed for i in range(1, 7)] == [False, False, True, True, False, True]
    assert (got[6].n_words, got[6].word_chars, got[6].n_symbols, got[6].n_dup_lines) == (4, 8, 2, 1)
    assert (got[4].n_repeat_words, got[6].n_repeat_words, got[3].n_words) == (80, 0, 0)
    assert got[5].n_failed_lines == 1
    assert [got[i].cleaned for i in (1, 2, 3, 5, 6)] == [clean, "", "", clean, rows[5][1]]


def test_numbers_and_fractions_are_no_letters(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["½", "² ①", "3 _", "a½", "né"])], "doc_id long, text string")
    training = spark.createDataFrame([(k, prose(k, 60), "en") for k in range(9)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit_documents(training)).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]


@pytest.mark.parametrize("text", ["a{} b", "{}", "a.{}", "{}\n.b", "x {}y{}z "])
def test_long_white_space(reference_encoding, text):
    coder = byte_bpe.Coder(RANKS)
    for space in (" " * 5000, "\n" * 4096, " \t\n\u3000" * 2000, " " * 4095 + "\x1c"):
        filled = text.replace("{}", space)
        assert coder.encode(filled) == reference_encoding.encode_ordinary(filled)
    much = text.replace("{}", " " * 1_500_000)
    assert coder.decode(coder.encode(much)) == much.encode()


def arc(version: bytes, records: list) -> bytes:
    about = version + b" 0 made-up\nfields\n"
    extra = b"200 - - 0 f.arc " if version == b"2" else b""
    out = b"filedesc://f.arc 0.0.0.0 2001 text/plain " + extra + b"%d\n" % len(about) + about + b"\n"
    for url, date, block in records:
        out += url + b" 192.0.2.1 " + date + b" text/html " + extra + b"%d\n" % len(block) + block + b"\n"
    return out


def test_archives_to_warc_and_back(spark, tmp_path):
    """Archives made up for the test, one of them gzipped and one cut off."""
    page = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    one = arc(b"1", [(b"http://a/", b"20010203040506", page + b"x\r\n\r\ny"), (b"http://b/", b"20010203040507", b"plain")])
    two = arc(b"2", [(b"http://c/", b"20020203040506", page + b"x\r\n\r\ny"), (b"http://d/", b"2003", page)])
    rows = [("1", one), ("2", gzip.compress(two)), ("3", one[:-9]), ("4", b""), ("5", None), ("6", b"no archive")]
    path = str(tmp_path / "warc")
    archives.write_warc(archives.warc_records(spark.createDataFrame(rows, "path string, content binary")), path)
    got = sorted((r.url, r.record_type, bytes(r.payload)) for r in archives.read_warc(spark, path).collect())
    assert got == [
        ("http://a/", "response", b"x\r\n\r\ny"), ("http://a/", "revisit", b""), ("http://b/", "resource", b"plain"),
        ("http://c/", "revisit", b""), ("http://d/", "response", b""),
    ]
    ids = {r.record_id: r for r in archives.read_warc(spark, path).collect()}
    assert all(ids[r.refers_to].digest == r.digest for r in ids.values() if r.refers_to)
    assert {r.digest for r in ids.values() if r.url == "http://d/"} == {base64.b32encode(hashlib.sha1(b"").digest()).decode()}


def test_odd_header_lines_lose_no_record(spark):
    """Archives made up for the test: spaces in URLs and types, a line without a date, an end cut off."""
    one = arc(b"1", [(b"http://a/b c", b"20010203040506", b"1"), (b"http://d/ 12", b"2001", b"2")])
    one += b"http://no-date text/html 3\nabc\nhttp://e/ 192.0.2.1 20010101 text/html; charset=utf-8 1\n3\nhttp://f/ 192.0.2.1 2001 text/html 99\n4"
    two = arc(b"2", [(b"http://g/h i", b"2001", b"5")]) + b"http://j/ - 2001 text/html; a=b 200 - - 12345678 my.arc 1\n6\nno end"
    rows = [("1", one), ("2", two), ("3", gzip.compress(one)[:-20]), ("4", b"x 1\n9"), ("5", None)]
    table = spark.createDataFrame(rows, "path string, content binary")
    got = archives.convert(table).collect()
    assert sorted(r.url for r in got) == ["http://a/b c", "http://d/ 12", "http://e/", "http://g/h i", "http://j/"]
    problems = sorted((r.path, r.reason) for r in archives.unreadable_records(table).collect())
    assert problems == [
        ("1", "cut off"), ("1", "unknown header"), ("2", "no length"), ("3", "damaged compression"), ("4", "unknown version")
    ]


def test_empty_tables(nothing):
    results = [
        byte_bpe.encode_texts(nothing, RANKS), packing.pack_documents(nothing, WORDS), quality.judge_documents(nothing),
        language.identify(nothing, language.fit_documents(nothing)), lm_score.score_texts(nothing, nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksums_are_of_little_endian_numbers(spark):
    row = packing.pack_documents(spark.createDataFrame([(1, None)], "doc_id long, text string"), WORDS).selectExpr("crc32(ids) c").first()
    assert row.c == zlib.crc32(b"\1\0\0\0")
