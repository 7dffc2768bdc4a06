"""Benchmark decontamination: training documents that hold a test item.

The seeds of a test item are its words that are rarest in the documents: so
many that a copy, however edited, still has ``NEAR`` of them close together if
its alignment can reach the limit.  Where a document has these, the words
around them are aligned with the item after Smith and Waterman.  So every copy
is found that an alignment of all items with all documents would find.  Test
items are compared with all documents in blocks of bounded size, each of which
every task holds in memory; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents, read_table
from inboxlens.llm.words import SIGNS, Words, map_texts, slices, words

SIMILARITY = 0.8
# A changed, missing or added word takes this much from the score of 1 per equal word.
PENALTY = 0.25
NEAR = 3  # seeds that must stand together; fewer for items of fewer words
BLOCK_CHARS = 5_000_000


@dataclass
class Items:
    """A block of test items, and their seeds in order with the item that each comes from."""

    ids: list
    words: list[np.ndarray]
    equal: np.ndarray  # words that a copy must share with the item
    span: np.ndarray  # words that a copy can have
    seed: np.ndarray
    item: np.ndarray


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted vocabulary occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                found = words(piece.column("text"), SIGNS).hash
                at = np.searchsorted(vocabulary, found).clip(max=len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == found], minlength=len(total))
        word = np.flatnonzero(total)
        yield pa.record_batch({"word": word, "n": total[word]})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return out


def read_items(ids: list, texts: list, docs: DataFrame, similarity: float) -> Items:
    """Items with at least one word, and their seeds by the words' counts in the documents."""
    found = words(pa.array(texts, pa.string()), SIGNS)
    kept = [(i, found.hash[a:b]) for i, a, b in zip(ids, found.bounds, found.bounds[1:]) if b > a]
    size = np.array([len(w) for _, w in kept], np.int64)
    equal = np.maximum(1, np.ceil(similarity * size - 1e-9)).astype(np.int64)
    span = size + np.ceil((1 - similarity) * size / PENALTY).astype(np.int64)
    seeds, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if kept:
        vocabulary = np.unique(found.hash)
        counts = count_words(docs, vocabulary)
        for item, (_, held) in enumerate(kept):
            # A copy lacks at most ``size - equal`` of the item's words, so it has NEAR of these.
            most = size[item] - equal[item] + min(NEAR, equal[item])
            rarest = np.lexsort((held, counts[np.searchsorted(vocabulary, held)]))[:most]
            seeds.append(np.unique(held[rarest]))
            items.append(np.full(len(seeds[-1]), item))
    seed, item = np.concatenate(seeds), np.concatenate(items)
    order = np.argsort(seed, kind="stable")
    return Items([i for i, _ in kept], [w for _, w in kept], equal, span, seed[order], item[order])


def passages(found: Words, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, first word and end of every passage with enough seeds of the item close together."""
    first = np.searchsorted(items.seed, found.hash)
    n = np.searchsorted(items.seed, found.hash, "right") - first
    at = np.repeat(np.arange(len(n)), n)
    item = items.item[np.arange(len(at)) + np.repeat(first - (np.cumsum(n) - n), n)]
    order = np.argsort(item, kind="stable")
    at, item = at[order], item[order]
    text = found.text[at]
    other = np.arange(len(at)) + np.minimum(NEAR, items.equal[item]) - 1
    fits = np.flatnonzero(other < len(at))
    other = other[fits]
    fits = fits[(item[other] == item[fits]) & (text[other] == text[fits]) & (at[other] - at[fits] < items.span[item[fits]])]
    at, item, text = at[fits], item[fits], text[fits]
    low = np.maximum(found.bounds[text], at - items.span[item])
    high = np.minimum(found.bounds[text + 1], at + items.span[item])
    # Passages of one text and item that overlap are one.
    new = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
                         | (low > np.concatenate([[0], high[:-1]])))
    last = np.append(new[1:], len(at)) - 1
    return zip(text[new], item[new], low[new], high[last[:len(new)]])


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment score of two word sequences, as a share of the item's length."""
    step = PENALTY * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - PENALTY, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -PENALTY))
        row = np.maximum.accumulate(new + step) - step  # words added in the passage
        best = max(best, float(row.max()))
    return best / len(item)


def _leaks(docs: DataFrame, items: Items, similarity: float, schema: str) -> DataFrame:
    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"), SIGNS)
        best = {}
        for text, item, low, high in passages(found, items):
            passage = found.hash[low:high]
            if np.isin(items.words[item], passage).sum() >= items.equal[item]:
                best[text, item] = max(alignment(items.words[item], passage), best.get((text, item), 0))
        hits = [(t, i, s) for (t, i), s in sorted(best.items()) if s >= similarity - 1e-9]
        return pa.record_batch([batch.column("doc_id").take(pa.array([t for t, _, _ in hits], pa.int64())),
                                pa.array([int(i) for _, i, _ in hits], pa.int64()),
                                pa.array([s for _, _, s in hits], pa.float64())], ["doc_id", "item", "similarity"])
    return map_texts(docs, align, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold a test item, whole or edited, with the item and the similarity.

    ``docs`` needs ``doc_id, text``, ``benchmark`` needs ``item_id, text``.
    Returns a row ``doc_id, item_id, similarity`` per document and item whose
    alignment reaches ``similarity`` of a perfect one; documents without a
    leak have no row.  Words are compared without case and punctuation.  Items
    of a few words are found wherever these stand in a row, so leave out those
    that say nothing.
    NULL and empty texts hold nothing and are held by nothing.  Rows with a NULL
    id are judged like others; repeated rows give one row each.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").dropDuplicates()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(chars // block_chars) + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"]
    out = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        read = read_items([r.item_id for r in rows], [r.text for r in rows], docs, similarity)
        spark = docs.sparkSession
        names = spark.createDataFrame([(i, x) for i, x in enumerate(read.ids)],
                                      f"item long, item_id {item_type.dataType.simpleString()}")
        schema = f"doc_id {id_type}, item long, similarity double"
        if read.ids:
            found = _leaks(docs, read, similarity, schema)
        else:
            found = spark.createDataFrame([], schema)
        found = found.join(F.broadcast(names), "item").select("doc_id", "item_id", "similarity")
        out = found if out is None else out.unionByName(found)
    return out


def leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by any document of a tables folder."""
    return benchmark_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
