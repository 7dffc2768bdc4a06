"""Near copies of documents: an exact similarity join on sets of word n-grams.

All n-grams have one global order, rare ones first.  Two sets that are similar
enough share one of their first n-grams in that order, so only those are
compared (prefix filter), and only where sizes and places allow the required
overlap.  A bitmap of about a bit per n-gram then proves most of the other
pairs too different (bitmap filter); it never rules out a similar pair.
Overlaps are then counted exactly by vertical partitioning: the
order is cut into ``FRAGMENTS``, the overlap of a pair is counted in each
fragment on its own, and the counts are summed per pair.

Large groups of near copies are not expanded into pairs.  Of all sets that
share an n-gram, the one with the fewest rare n-grams before it is the hub and
is compared with all others.  After that, only sets that are not yet connected
are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import map_texts, mix, slices, words
from inboxlens.operators.components import link_components
from inboxlens.session import new_run_dir

FRAGMENTS = 8
# Rows of two numbers that every executor may hold to pick texts without a shuffle.
BROADCAST_ROWS = 1_000_000
# N-grams are counted together by hash; the counts only decide their order, so any number is right.
COUNTERS = 1 << 16


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, by text and hash, and where each text's begin.

    A text with fewer words than ``size`` has its whole word sequence as one n-gram.
    """
    found = words(texts)
    gram, at = found.grams(size)
    text, bounds = found.text[at], found.bounds
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    whole = [mix((found.hash[a:b] * (2 * np.arange(1, b - a + 1, dtype=np.uint64) + np.uint64(b - a))).sum(keepdims=True))[0]
             for a, b in zip(bounds[short], bounds[short + 1])]
    gram, text = np.concatenate([gram, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _set_keys(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram ^ np.uint64(0x5851F42D4C957F2D)))])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def bitmaps(gram: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parities of each set's n-grams by hash, 64 to a number, and where each set's begin.

    A set has the least power of two of such numbers that gives it a bit per
    n-gram.  Every n-gram that only one of two sets holds changes one bit, so
    sets differ in at least as many n-grams as their bitmaps do in bits.
    """
    n = np.diff(bounds)
    length = np.left_shift(1, np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64))
    starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(length)])
    at = gram & np.repeat(64 * length - 1, n).astype(np.uint64)
    out = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(out, np.repeat(starts[:-1], n) + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return out.view(np.int64), starts


def _bits_apart(a: str, b: str) -> str:
    """SQL: in how many bits two bitmaps differ, the longer one folded once; 0 if their lengths still differ."""
    def folded(x: str, other: str) -> str:
        half = f"shiftright(size({x}), 1)"
        return (f"if(size({x}) > size({other}), zip_with(slice({x}, 1, {half}), slice({x}, {half} + 1, {half}), (p, q) -> p ^ q), {x})")

    return (f"if(size({a}) <= 2 * size({b}) AND size({b}) <= 2 * size({a}), aggregate(zip_with({folded(a, b)}, {folded(b, a)}, "
            "(p, q) -> bit_count(p ^ q)), 0, (total, n) -> total + n), 0)")


def _counters(docs: DataFrame, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                total += np.bincount((gram_sets(piece.column("text"), size)[0] % np.uint64(COUNTERS)).astype(np.int64),
                                     minlength=COUNTERS)
        yield pa.record_batch({"counter": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(COUNTERS, np.int64)
    rows = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    for r in rows.toArrow().to_pylist():
        out[r["counter"]] = r["n"]
    return out


def _overlap_allows(percent: int, a: str, b: str, overlap: str) -> str:
    """SQL: whether sets of sizes ``a`` and ``b`` with that overlap are similar enough."""
    return f"(100 + {percent}) * ({overlap}) >= {percent} * ({a} + {b})"


def _similar(pairs: DataFrame, docs: DataFrame, members: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose sets are similar enough."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    (keys.join(members, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.any_value("n").alias("n"), F.any_value("bits").alias("bits"))
     .write.parquet(f"{path}/compared"))
    compared = spark.read.parquet(f"{path}/compared")
    side = lambda name: compared.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}"))
    (pairs.join(side("a"), "a").join(side("b"), "b")
     .filter(f"(100 + {percent}) * {_bits_apart('bits_a', 'bits_b')} <= (100 - {percent}) * (n_a + n_b)")
     .select("a", "b", "n_a", "n_b").write.parquet(f"{path}/close"))
    pairs = spark.read.parquet(f"{path}/close")
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    needed = compared.select("key", "doc_id").join(keys, "key", "left_semi")
    if needed.count() <= BROADCAST_ROWS:  # else all texts are shuffled to find these
        needed = F.broadcast(needed)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram, bounds = gram_sets(batch.column("text"), size)
        keys = batch.column("key").to_numpy()
        right = _set_keys(gram, bounds) == keys  # another row may have the same id
        part = (gram // np.uint64(2**64 // FRAGMENTS)).astype(np.int64)
        text = np.repeat(np.arange(len(keys)), np.diff(bounds))
        starts = np.searchsorted(text * FRAGMENTS + part, np.arange(len(keys) * FRAGMENTS + 1))
        keep = np.flatnonzero((np.diff(starts) > 0) & np.repeat(right, FRAGMENTS))
        lists = pa.LargeListArray.from_arrays(starts, gram.view(np.int64)).cast(pa.list_(pa.int64())).take(pa.array(keep))
        return pa.record_batch([pa.array(keys[keep // FRAGMENTS]), pa.array(keep % FRAGMENTS), lists], ["key", "fragment", "grams"])

    texts = docs.select("doc_id", "text").join(needed, "doc_id").select("key", "text")
    map_texts(texts, cut, "key long, fragment long, grams array<long>").dropDuplicates(["key", "fragment"]).write.parquet(f"{path}/fragments")
    parts = spark.read.parquet(f"{path}/fragments")
    one = parts.select(F.col("key").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    other = parts.select(F.col("key").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    return (pairs.join(one, "a").join(other, ["b", "fragment"])
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("overlap"))
            .filter(_overlap_allows(percent, "n_a", "n_b", "overlap")).select("a", "b"))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between similar ones.

    ``docs`` needs ``doc_id, text``.  Two documents are linked if their sets
    of n-grams of ``size`` words (A to Z lower-cased) share at least
    ``percent`` per cent of their union.  Returns ``doc_id, n_shingles,
    component_id``, a row per document; ``component_id`` is the least id that
    links lead to, its own included.  A text without words (NULL, empty) has
    an empty set and no links; rows with a NULL id are in no other's group.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-copies")
    docs = docs.select("doc_id", "text")
    load = _counters(docs, size)

    def first_grams(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram, bounds = gram_sets(batch.column("text"), size)
        n = np.diff(bounds)
        text = np.repeat(np.arange(len(n)), n)
        order = np.lexsort((gram, load[(gram % np.uint64(COUNTERS)).astype(np.int64)], text))
        place = np.arange(len(gram)) - bounds[text]
        first = place < (n - (percent * n + 99) // 100 + 1)[text]
        starts = np.searchsorted(text[first], np.arange(len(n) + 1))
        lists = pa.LargeListArray.from_arrays(starts, gram[order][first].view(np.int64)).cast(pa.list_(pa.int64()))
        bits, begin = bitmaps(gram, bounds)
        bits = pa.LargeListArray.from_arrays(begin, bits).cast(pa.list_(pa.int64()))
        return pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(_set_keys(gram, bounds)), lists, bits],
                               ["doc_id", "n", "key", "first", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    map_texts(docs, first_grams, f"doc_id {id_type}, n long, key long, first array<long>, bits array<long>").write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    members = sets.filter("n > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "key", "bits")

    grams = sets.filter("n > 0 AND doc_id IS NOT NULL").select("key", "n", F.posexplode("first").alias("place", "gram"))
    central = F.col("place") * (1 << 40) + F.shiftrightunsigned("key", 24)
    hubs = grams.groupBy("gram").agg(
        F.min_by("key", central).alias("hub"), F.min_by("n", central).alias("hub_n"), F.min("place").alias("hub_place"),
        F.min("key").alias("least"), F.max("key").alias("greatest")).filter("least < greatest").drop("least", "greatest")
    shared = grams.join(hubs, "gram").distinct()
    shared.write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    possible = lambda a, b: _overlap_allows(percent, f"{a}n", f"{b}n", f"least({a}n - {a}place, {b}n - {b}place)")
    tried = (shared.filter("key != hub").filter(possible("", "hub_"))
             .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct())
    links = _similar(tried, docs, members, size, percent, f"{path}/hubs")
    groups = link_components(links, "a", "b")

    # Sets that share an n-gram but are still apart.
    labelled = (shared.join(groups, shared["key"] == groups["node"], "left")
                .select("gram", "key", "n", "place", F.coalesce("component", "key").alias("part")))
    some = labelled.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    labelled = labelled.join(some.select("gram"), "gram")
    other = labelled.select("gram", *[F.col(c).alias(f"other_{c}") for c in ("key", "n", "place", "part")])
    rest = (labelled.join(other, "gram").filter("key < other_key AND part != other_part").filter(possible("", "other_"))
            .select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct())
    tried = spark.read.parquet(f"{path}/hubs/pairs")
    more = _similar(rest.join(tried, ["a", "b"], "left_anti"), docs, members, size, percent, f"{path}/rest")
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    groups = link_components(joined, "a", "b")

    labelled = members.join(groups, members["key"] == groups["node"], "left").select(
        "doc_id", F.coalesce("component", "key").alias("part"))
    least = labelled.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    found = labelled.join(least, "part").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies (three-word n-grams, 90 per cent) among all documents of a tables folder."""
    return near_copies(read_documents(spark, tables_dir), size=3, percent=90)
