"""Removal of passages of several lines that stand elsewhere in the corpus too.

Texts are cut into chunks of lines where rolling hashes over two neighbouring
lines say so. Each of 16 bits of such a hash stands for an independent set of
boundaries: one half of the hash says in which sets a chunk begins with its first
line, the other in which sets a chunk ends with its second. A chunk runs from a
beginning to the next end of the same set, so it depends on its own lines only and
is cut alike wherever it stands. Passages of two lines are a chunk of some set in
99 % of all cases; of longer ones next to nothing is missed.

Chunks that stand in several places are found by hash. The hashes that recur mark
the bits of a map of fixed size, so that only chunks that may recur are shuffled
with their text. These are compared byte by byte with the first of their hash. The
first stays; the lines of all others are removed. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored

SETS = 16
# A chunk that no set has ended by then ends here.
LONGEST = 4
MAP_BITS = 1 << 26


def chunked(rows: DataFrame) -> DataFrame:
    """``rows`` with their lines, and their chunks: first line, from 1, and number of lines. Blank lines don't count."""
    columns = rows.columns
    rows = rows.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    rows = rows.withColumn("full", F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.length(F.trim(F.get("lines", i - 1))) > 0))
    rows = rows.withColumn("own", F.transform("full", lambda i: F.xxhash64(F.get("lines", i - 1))))
    pair = F.transform("own", lambda h, k: F.when(k + 1 < F.size("own"), F.xxhash64(h, F.get("own", k + 1))))
    rows = rows.withColumn("rolling", pair)

    def chunk(rolling: Column, k: Column) -> Column:
        """The chunk that begins with line ``k``: of the sets that begin there, the first to end."""
        begun, last = rolling.bitwiseAND((1 << SETS) - 1), F.lit(None).cast("int")
        for n in range(LONGEST, 1, -1):
            # The sets that begin here and have an end by the n-th line; at the greatest length, any.
            ends = begun if n == LONGEST else begun.bitwiseAND(F.shiftright(F.get("rolling", k + n - 2), SETS))
            last = F.when(ends != 0, F.get("full", k + n - 1)).otherwise(last)
        return F.struct(F.get("full", k).alias("at"), (last - F.get("full", k) + 1).alias("n"))

    return rows.select(*columns, "lines", F.filter(F.transform("rolling", chunk), lambda c: c["n"].isNotNull()).alias("chunks"))


def chunk_texts(rows: DataFrame) -> DataFrame:
    """One row per chunk: place (document id, row, first line), n, its text and the text's hash."""

    def with_body(c):
        return F.struct(c["at"].alias("at"), c["n"].alias("n"), F.array_join(F.slice("lines", c["at"], c["n"]), "\n").alias("body"))

    # explode would first filter on size(chunks) > 0, with the expressions that make the chunks copied into it.
    each = chunked(rows).select("doc_id", "row_key", F.explode_outer(F.transform("chunks", with_body)).alias("c")).where("c is not null")
    return each.select(F.struct("doc_id", "row_key", "c.at").alias("place"), "c.n", "c.body", F.xxhash64("c.body").alias("hash"))


def marked(hashes: DataFrame) -> DataFrame:
    """The bit map of ``hashes``: part and bits, at most ``MAP_BITS`` / 32768 rows of 4 KB."""
    bit = F.col("hash").bitwiseAND(MAP_BITS - 1) + 1
    return hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))


def may_recur(chunks: DataFrame, bits: DataFrame) -> DataFrame:
    """The ``chunks`` whose hashes are marked in ``bits``, which is small enough to go to every task."""
    bit = F.col("hash").bitwiseAND(MAP_BITS - 1)
    found = chunks.join(F.broadcast(bits), F.bitmap_bucket_number(bit + 1) == F.col("part"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8 % 4096).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.where(byte.bitwiseAND(F.expr(f"shiftleft(1, cast(hash & 7 as int))")) != 0).drop("part", "bits")


def repeated_chunks(rows: DataFrame) -> DataFrame:
    """For ``rows`` (doc_id, row_key, text): row_key and drops, the chunks (at, n) whose lines are to be removed."""
    chunks = chunk_texts(rows)
    again = chunks.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    bits = stored(marked(again), "repeated-hashes")
    found = stored(may_recur(chunks, bits), "likely-chunks")
    first = found.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("place", "body")).alias("first")).where("times > 1")
    later = found.join(first.drop("times").hint("merge"), "hash").where("place != first.place and body = first.body")
    drops = later.groupBy("place.row_key").agg(F.collect_set(F.struct("place.at", "n")).alias("drops"))
    return stored(drops, "chunk-drops")


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines of repeated chunks cut out of ``text``, and columns n_lines and n_removed_lines added.

    Other columns pass through; columns that already have these two names are
    replaced. Of equal chunks, the one with the smallest document id stays. Rows
    that share an id, or have none, are told apart by their texts; if these are
    equal too, they are one and the same and lose no lines to each other. A null
    text stays null. A text made of repeated chunks alone becomes empty; its row
    stays. An empty table gives an empty table.
    """

    def key(own: Column, body: Column) -> Column:
        return F.md5(F.concat_ws("\n", own.cast("string"), body))

    drops = repeated_chunks(docs.select(F.col(doc_id).alias("doc_id"), key(F.col(doc_id), F.col(text)).alias("row_key"), F.col(text).alias("text")))
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    # The same kind of join at every size, so that what is shuffled grows with the input.
    rows = docs.select(row, key(F.col(doc_id), F.col(text)).alias("row_key")).join(drops.hint("merge"), "row_key", "left")
    old = F.col(f"row.`{text}`")
    rows = rows.withColumn("lines", F.split(F.coalesce(old, F.lit("")), "\n", -1))
    gone = F.flatten(F.transform("drops", lambda c: F.sequence(c["at"], c["at"] + c["n"] - 1)))
    every = F.sequence(F.lit(1), F.size("lines"))
    rows = rows.withColumn("kept", F.when(F.col("drops").isNull(), every).otherwise(F.array_except(every, gone)))
    left = F.array_join(F.transform("kept", lambda i: F.get("lines", i - 1)), "\n")
    new = F.when(F.col("drops").isNull(), old).otherwise(left)
    return rows.select(
        *[(new if c == text else F.col(f"row.`{c}`")).alias(c) for c in others],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed_lines"),
    )


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the text that is left of it, the number of its lines and of those removed."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return remove_repeated_chunks(docs).withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
