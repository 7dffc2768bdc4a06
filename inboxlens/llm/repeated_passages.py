"""Removing passages that occur earlier, by sorting suffixes.

A stretch of ``LENGTH`` bytes is repeated if it also starts earlier.  Sorting
all suffixes would put equal stretches side by side, but carry each byte a
hundred times.  So stretches are first held together by their seed, the
shorter stretch within them that has the least hash: equal stretches have
equal seeds, and neighbouring ones mostly share theirs (a *block*).

1. Blocks are compared by a digest of all their bytes.  Whatever equals an
   earlier block is repeated as a whole.
2. Blocks that have their seed in common with different ones may be equal in
   part.  Only their suffixes are sorted, deep-shallow: by eight bytes at a
   time to a shallow depth, then with a blind trie, which looks only at bytes
   in which suffixes differ.

Texts cross the network packed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import BYTE_VALUE, map_texts, mix, powers, text_bytes
from inboxlens.session import new_run_dir

LENGTH = 100
SEED = 40
# Bytes of text whose blocks are compared in one go.
GROUP_BYTES = 500_000
SHALLOW = 4  # times eight bytes

_BASE, _BASE2 = 0x9E3779B97F4A7C13, 0xD1342543DE82EF95
_PLACE = np.uint64(31)  # bits for a place in a text, which Spark keeps below 2 GiB


def _digest(data: np.ndarray, base: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the digest of the bytes from each start to each end."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * powers(len(data), base))])
    inverse = powers(len(data) + 1, pow(base, -1, 1 << 64))
    return lambda start, end: mix((sums[end] - sums[start]) * inverse[start])


def blocks(texts: pa.Array) -> dict[str, np.ndarray]:
    """Blocks of all texts: text, start of the first stretch, number of stretches, seed and digest."""
    data, offsets = text_bytes(texts)
    count = len(data) - LENGTH + 1
    if count < 1:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "n", "seed", "digest")}
    digest = _digest(data, _BASE)
    at = np.arange(len(data) - SEED + 1)
    seed = digest(at, at + SEED)
    least = seed >> _PLACE << _PLACE | at.astype(np.uint64)
    width, span = LENGTH - SEED + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span:][:count])
    place = (least & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:count]
    whole = np.arange(count) + LENGTH <= offsets[1:][text]  # the stretch ends within its text
    new = np.ones(count, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), count)
    n = stops[np.searchsorted(stops, first, "right")] - first
    content = digest(first, first + n + LENGTH - 1) ^ _digest(data, _BASE2)(first, first + n + LENGTH - 1)
    return {"text": text[first], "start": first - offsets[text[first]], "n": n, "seed": seed[place[first]].view(np.int64),
            "digest": mix(content + (place[first] - first).astype(np.uint64)).view(np.int64)}


def _later(new: np.ndarray, doc: np.ndarray, body: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Of sorted rows, where ``new`` begins a group: those at another place than the group's first."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (body != body[first]) | (start != start[first])


def compare_blocks(table: pa.Table) -> pa.Table:
    """Of the blocks of some seeds, those that equal an earlier one, and the first of those that differ from others."""
    col = {c: table.column(c).to_numpy() for c in ("doc", "body", "start", "seed", "digest")}
    order = np.lexsort((col["start"], col["body"], col["doc"], col["digest"], col["seed"]))
    seed, digest = col["seed"][order], col["digest"][order]
    new_seed, first = np.ones(len(order), bool), np.ones(len(order), bool)
    new_seed[1:] = seed[1:] != seed[:-1]
    first[1:] = new_seed[1:] | (digest[1:] != digest[:-1])
    group = np.cumsum(new_seed) - 1
    mixed = np.bincount(group, weights=first)[group] > 1
    later = _later(first, *(col[c][order] for c in ("doc", "body", "start")))
    keep = later | mixed
    return table.select(["doc", "body", "start", "n", "seed"]).take(pa.array(order[keep])).append_column(
        "whole", pa.array(later[keep]))


def blind_trie(suffixes: list[bytes]) -> list[list[int]]:
    """Groups of equal strings, found with a trie that branches on differing bytes only.

    A node is ``[byte to look at, {byte: node}]``, a leaf the list of its
    strings' numbers.  A string descends without comparing what lies between
    branches, and is then compared once with the leaf it has come to.
    """
    root: list | None = None
    leaves = []
    for number, text in enumerate(suffixes):
        if root is None:
            root = leaf = [number]
            leaves.append(leaf)
            continue
        node = root
        while isinstance(node[-1], dict):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = suffixes[node[0]]
        if text == other:
            node.append(number)
            continue
        a, b = np.frombuffer(text, np.uint8), np.frombuffer(other, np.uint8)
        differs = int(np.argmax(a != b))
        leaf = [number]
        leaves.append(leaf)
        parent, node = None, root
        while isinstance(node[-1], dict) and node[0] < differs:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node[-1], dict) and node[0] == differs:
            node[1][text[differs]] = leaf
            continue
        branch = [differs, {text[differs]: leaf, other[differs]: node}]
        if parent is None:
            root = branch
        else:
            parent[1][text[parent[0]]] = branch
    return leaves


def equal_stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the texts that occur more than once: text, place, and a number per different stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), size - LENGTH + 1)
    offset = np.cumsum(size) - size
    place = np.arange(len(text)) - np.repeat(np.cumsum(size - LENGTH + 1) - (size - LENGTH + 1), size - LENGTH + 1)
    start = offset[text] + place
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = sum(padded[k:k + len(data)] << np.uint64(56 - 8 * k) for k in range(8))
    alive, group = np.arange(len(text)), np.zeros(len(text), np.int64)
    for depth in range(SHALLOW):  # only suffixes that are still equal to another one go on
        key = eight[start[alive] + 8 * depth]
        order = np.lexsort((key, group))
        alive, group, key = alive[order], group[order], key[order]
        new = np.ones(len(alive), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        more = np.bincount(group, minlength=1)[group] > 1
        alive, group = alive[more], group[more]
    found, number, whole = [], [], data.tobytes()
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(alive) else []
    for low, high in zip(edges, edges[1:]):
        members = alive[low:high]
        for leaf in blind_trie([whole[s:s + LENGTH] for s in start[members].tolist()]):
            if len(leaf) > 1:
                found.append(members[leaf])
                number.append(np.full(len(leaf), len(number)))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    rows = np.concatenate(found)
    return text[rows], place[rows], np.concatenate(number)


def compare_suffixes(table: pa.Table) -> pa.Table:
    """Stretches within blocks that also start earlier, as ``doc, body, start, n``."""
    text, place, number = equal_stretches(table.column("bytes").to_pylist())
    doc, body, start = (table.column(c).to_numpy() for c in ("doc", "body", "start"))
    order = np.lexsort((start[text] + place, body[text], doc[text], number))
    text, place, number = text[order], place[order], number[order]
    new = np.ones(len(order), bool)
    new[1:] = number[1:] != number[:-1]
    later = _later(new, doc[text], body[text], start[text] + place)
    text, place = text[later], place[later]
    return pa.table({"doc": doc[text], "body": body[text], "start": start[text] + place, "n": np.ones(len(text), np.int64)})


def _packed(docs: DataFrame) -> DataFrame:
    codec = "zstd"

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc"), batch.column("body"), pa.array([len(t) for t in texts], pa.int64()),
                                pa.array([pa.compress(t, codec, asbytes=True) for t in texts], pa.binary())],
                               ["doc", "body", "size", "packed"])
    return map_texts(docs, pack, "doc long, body long, size long, packed binary")


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    by_doc = marks.groupBy("doc", "body").agg(F.collect_list(F.struct(*marks.columns[2:])).alias("marks"))
    return _packed(docs).join(by_doc, ["doc", "body"], how)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of 100-byte stretches that start earlier.

    ``docs`` needs ``doc_id`` (an integer) and ``text``, read as UTF-8 bytes.
    Earlier means in a document with a smaller id, or further ahead in the
    same one; stretches are judged on the texts as given.  Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept`` (binary), a row per document.  A NULL
    text counts as empty; a NULL id comes before all others.  Rows equal in id
    and text are one document and keep the same bytes; rows equal in id only
    are ordered by a hash of their texts.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "repeated-passages")
    lowest = -(1 << 63)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("body"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = int(size // GROUP_BYTES) + 1
    group = F.pmod(F.xxhash64("seed"), F.lit(groups)).alias("part")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = blocks(batch.column("text"))
        text = found.pop("text")
        return pa.record_batch({"doc": batch.column("doc").to_numpy()[text], "body": batch.column("body").to_numpy()[text], **found})

    cut_blocks = map_texts(docs, cut,
                           "doc long, body long, start long, n long, seed long, digest long")
    (cut_blocks.groupBy(group).applyInArrow(
        compare_blocks, "doc long, body long, start long, n long, seed long, whole boolean").write.parquet(f"{path}/blocks"))
    found = spark.read.parquet(f"{path}/blocks")

    def bytes_of_blocks(batches):
        for batch in batches:
            for row in batch.to_pylist():
                text = pa.decompress(row["packed"], row["size"], "zstd", asbytes=True)
                marks = row["marks"]
                yield pa.record_batch({
                    "doc": [row["doc"]] * len(marks), "body": [row["body"]] * len(marks),
                    "start": [m["start"] for m in marks], "seed": [m["seed"] for m in marks],
                    "bytes": [text[m["start"]:m["start"] + m["n"] + LENGTH - 1] for m in marks]})

    partly = _with_marks(docs, found.filter("NOT whole").select("doc", "body", "start", "n", "seed"), "inner")
    (partly.mapInArrow(bytes_of_blocks, "doc long, body long, start long, seed long, bytes binary")
     .groupBy(group).applyInArrow(compare_suffixes, "doc long, body long, start long, n long").write.parquet(f"{path}/stretches"))
    repeated = found.filter("whole").select("doc", "body", "start", "n").union(spark.read.parquet(f"{path}/stretches"))

    def remove(batches):
        for batch in batches:
            out = defaultdict(list)
            for row in batch.to_pylist():
                text = np.frombuffer(pa.decompress(row["packed"], row["size"], "zstd", asbytes=True), np.uint8)
                edge = np.zeros(len(text) + 1, np.int64)
                for m in row["marks"] or []:
                    edge[m["start"]] += 1
                    edge[m["start"] + m["n"] + LENGTH - 1] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                out["doc_id"].append(None if row["doc"] == lowest else row["doc"])
                out["n_bytes"].append(len(text))
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                out["kept"].append(text[~gone].tobytes())
            yield pa.record_batch(dict(out), schema=pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return _with_marks(docs, repeated, "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents of a tables folder, by digest."""
    return remove_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
