"""Groups of nearly equal documents, found by MinHash and confirmed on whole sets of word shingles.

Each document's set of shingles is hashed once; the smallest hash in each of a
number of bins is its signature, and an empty bin borrows from a filled one that
a fixed random order names (one-permutation hashing with optimal densification).
Documents that agree in a band of bins share a bucket. First every member is
compared with the bucket's hub, the document that has the most company over all
its buckets. That joins most groups with about n pairs for n members.

Members of different components may still be linked. Of two such members, one at
least is too far from the hub for a link, so that they can only be near each other
if they differ from the hub in the same shingles. How many these must be follows
from the sizes, and pairs are looked for by the rarest of them. Many variants of one
text, each with changes of its own, so cost a few pairs each and not one with every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.buffers import LOWER, Spans, blocks, mix, utf8, words
from tessera.llm.components import connected_components
from tessera.llm.tables import documents, stored

BANDS = 28
ROWS = 6
BINS = BANDS * ROWS
# Row t names, for every bin, the bin to borrow from at the t-th try.
BORROW = np.random.default_rng(7).integers(0, BINS, (64 * BINS, BINS))


def shingle_hashes(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    data, offsets = utf8(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    each = Spans(data).hashes(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    n = max(0, len(each) - size + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = mix(runs ^ each[k : k + n])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            short = np.zeros(min(1, b - a), np.uint64)
            for x in each[a:b]:
                short = mix(short ^ x)
            out.append(short)
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, for a sorted set that isn't empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    at = np.minimum(np.searchsorted(bins, np.arange(BINS)), len(bins) - 1)
    filled = bins[at] == np.arange(BINS)
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for tries in BORROW:
        if not len(empty):
            break
        source[empty] = tries[empty]
        empty = empty[~filled[source[empty]]]
    return shingles[at[source]]


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_hashes(batch, size)
            full = [s for s in sets if len(s)]
            table = np.array([signature(s) for s in full], np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
            for k in range(ROWS):
                keys = mix(keys ^ table[:, :, k])
            ends = np.cumsum([0] + [BANDS * (len(s) > 0) for s in sets]).astype(np.int32)
            sums = [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s), initial=np.uint64(0))]) for s in sets]
            sums = np.array(sums, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(sums[:, 0]),
                    pa.array(sums[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "s1", "s2", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            sets = shingle_hashes(batch, size)
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "shingles"]
            )

    return run


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, doc_id, n_shingles) of buckets with two or more, and their company.

    The company of a document is the number of members summed over its buckets.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    members = stored(members.join(sizes, "bucket"), "bucket-members")
    company = stored(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "company")
    return members.drop("n").join(company, "doc_id")


def choose_hubs(members: DataFrame) -> DataFrame:
    """(bucket, hub, m) for each bucket: its document with the most company, and the number of its shingles."""
    first = F.min(F.struct(-F.col("company"), F.col("doc_id").alias("hub"), F.col("n_shingles").alias("m"))).alias("first")
    return members.groupBy("bucket").agg(first).select("bucket", "first.hub", "first.m")


def hub_pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a: a hub, b) of each hub and the members of its bucket whose number of shingles allows a link."""
    near = F.least("m", "n_shingles") * 100 >= F.greatest("m", "n_shingles") * percent
    pairs = members.join(hubs, "bucket").where((F.col("doc_id") != F.col("hub")) & near)
    return pairs.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()


def open_members(members: DataFrame, hubs: DataFrame, labels: DataFrame) -> DataFrame:
    """(hub, doc_id, component) for the members, but for the hub, of buckets that still have several components without it."""
    left = members.select("bucket", "doc_id").join(hubs.drop("m"), "bucket").where("doc_id != hub")
    left = left.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    left = stored(left.withColumn("component", F.coalesce("component", "doc_id")), "bucket-members")
    parts = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(left.join(parts.select("bucket"), "bucket", "left_semi").drop("bucket").distinct(), "open-members")


def differences(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The shingles in which ``members`` (hub, doc_id, component) differ from their hub, as far as a link may show in them.

    A row has the sizes ``n`` of the document's set and ``d`` of its difference, and
    ``rest``: so many of the shared shingles of the difference come from this one on, the rarest first.

    Sets of n and m shingles are linked if they differ in at most (n + m) * ``far``. With differences of d and e from the
    hub, they must have (d + e - (n + m) * far) / 2 of them in common; what is left out here has no partner for that.
    """
    other = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("y"))
    both = members.join(sets.withColumnRenamed("shingles", "x"), "doc_id").join(other, "hub")
    differs = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    both = both.select("hub", "doc_id", "component", F.size("x").alias("n"), F.size("y").alias("m"), differs.alias("differs"))
    each = stored(both.withColumn("d", F.size("differs")).withColumn("shingle", F.explode("differs")).drop("differs"), "differences")
    often = each.groupBy("hub", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    common_last = Window.partitionBy("hub", "doc_id").orderBy(F.desc("times"), "shingle")
    each = each.join(often, ["hub", "shingle"]).withColumn("rest", F.row_number().over(common_last))
    # All in units of 1 / (100 + percent). A document near the hub is only looked for by those that are far from it.
    whole, far = 100 + percent, 100 - percent
    linked = F.col("d") * whole <= (F.col("n") + F.col("m")) * far
    least = F.col("d") * whole - F.when(linked, F.col("n") - F.col("m")).otherwise(F.col("n") + F.col("m")) * far
    return stored(each.where(2 * F.col("rest") * whole >= least).drop("m", "times"), "telling-differences")


def variant_pairs(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may have enough of their differences from a hub in common for a link."""
    names = {"doc_id": "b", "component": "its", "n": "m", "d": "e", "rest": "others"}
    whole, far = 100 + percent, 100 - percent
    needed = (F.col("d") + F.col("e")) * whole - (F.col("n") + F.col("m")) * far
    near = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    enough = 2 * F.least("rest", "others") * whole >= needed
    pairs = differences.join(differences.withColumnsRenamed(names), ["hub", "shingle"])
    pairs = pairs.where((F.col("component") < F.col("its")) & near & enough)
    return pairs.select(F.col("doc_id").alias("a"), "b").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``size``-word shingles have at
    least ``percent`` of their union in common; component_id is the smallest id
    reached over links, and the document that has it is kept. Documents without
    words (null, empty or blank texts) are linked with none. Equal sets count
    as one document in the search. Of two documents in a bucket, either both are in
    one component or their sets can't be linked. Ids are whole numbers;
    rows that share an id are linked with each other.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"
    sketches = stored(texts.mapInArrow(_sketch(size), schema), "sketches")
    full = sketches.where("n_shingles > 0")
    copies = full.groupBy("s1", "s2", "n_shingles").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    copies = stored(copies.where("n > 1").drop("n"), "equal-sets")
    firsts = F.coalesce("first", "doc_id")
    rows = sketches.join(copies, ["s1", "s2", "n_shingles"], "left").select("doc_id", "n_shingles", firsts.alias("first"), "bands")
    members = rows.where("doc_id = first").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    members = stored(shared_buckets(members), "open-buckets")
    wanted = members.select("doc_id").distinct()
    sets = stored(texts.join(wanted, "doc_id").mapInArrow(_sets(size), "doc_id long, shingles array<long>"), "shingle-sets")

    hubs = stored(choose_hubs(members), "hubs")
    links = confirmed(sets, stored(hub_pairs(members, hubs, percent), "candidates"), percent)
    labels = connected_components(links)
    told = differences(sets, open_members(members, hubs, labels), percent)
    more = confirmed(sets, stored(variant_pairs(told, percent), "candidates"), percent)
    if not more.isEmpty():
        labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    component = F.coalesce("component", "first")
    joined = rows.drop("bands").join(labels.withColumnRenamed("node", "first"), "first", "left")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole ``sets`` of shingles are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - F.col("common")
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y", common.alias("common"))
    return stored(both.where(F.col("common") * 100 >= union * percent).select("a", "b"), "confirmed-links")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(documents(spark, sf_dir), size=3, percent=85)
