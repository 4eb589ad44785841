"""Byte-level BPE of whole texts by tree reduction.

A text is halved until its parts are short, each part is encoded alone, and
neighbours are joined from the leaves up. A cut can only disturb what stands
next to it, so a join encodes a window around the cut anew and widens it until
both of its ends lie where the split pattern can't reach across: between a
character of a word, or its punctuation, and a space. No match holds a space
after such a character, so the tokens outside the window stay as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.buffers import blocks
from tessera.llm.tables import documents

# How the public rank files want a text to be split before its bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The first character of a border that no match crosses.
BORDER = re.compile(r"[\w.,;:!?](?=[ \n])")
LEAF_CHARS = 4096
# White space this long is cut out beforehand, as no border can lie in it. The pattern takes it as one match,
# but for its last character if more text follows.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")


class Coder:
    """Encodes texts to ids and back by a file of ranks, one ``base64 rank`` pair a line."""

    def __init__(self, path: str, leaf: int = LEAF_CHARS):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encode_part, self.encode_match = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (PATTERN, r"[\s\S]+")
        )
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self.encode_tree(text[at : space.start()]) + self.encode_match(text[space.start() : end])
            at = end
        return ids + self.encode_tree(text[at:])

    def encode_tree(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.encode_part(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode_tree(left), right, self.encode_tree(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of two neighbouring texts together."""
        width, begin, end = 32, None, None
        while begin is None or end is None:
            if begin is None:
                tail = max(0, len(left) - width)
                borders = [m.end() for m in BORDER.finditer(left, tail)]
                begin = borders[-1] if borders else None if tail else 0
            if end is None:
                border = BORDER.search(right[: width + 1])
                end = border.end() if border else None if width < len(right) else len(right)
            width *= 4
        last = self.drop(reversed(left_ids), len(left[begin:].encode()))
        first = self.drop(right_ids, len(right[:end].encode()))
        return left_ids[: len(left_ids) - last] + self.encode_part(left[begin:] + right[:end]) + right_ids[first:]

    def drop(self, ids: Iterable[int], size: int) -> int:
        """How many of the first ``ids`` make up ``size`` bytes."""
        n = 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.bytes_of[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, concatenated up a tree of halves."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(2)
def coder(path: str) -> Coder:
    """One coder for each file and Python worker."""
    return Coder(path)


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, and SHA-256 of the ids and of the bytes they decode to.

    ``ranks`` is the path of a rank file that every executor can open. The ids
    are hashed as decimal numbers joined by single spaces; with ``with_ids``
    they are returned as well. No string is taken for a special token. Null
    counts as an empty text, which has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(ranks)
        for batch in blocks(batches, "text"):
            rows = []
            for body in batch.column("text").to_pylist():
                ids = own.encode(body or "")
                decimal = " ".join(map(str, ids)).encode()
                row = (len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest())
                rows.append((*row, ids) if with_ids else row)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names[: len(columns) + 1])

    rows = docs.selectExpr(f"cast(`{doc_id}` as long) doc_id", f"`{text}` text")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + ", ids array<int>" * with_ids)


def encode_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to. ``folder`` holds the tokenizers."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents(spark, sf_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"))
