"""Runs of words that repeat with a period, such as a line written again and again.

A run is a stretch of words that repeats with some smallest period at least
twice and that no neighbouring word prolongs.  Words are appended one by one
to a text whose suffix automaton is known: the access operation of a link-cut
tree walks from the state of the text so far to the root and recolours the
path with the place reached.  Each piece of the path that had one colour tells
where those suffixes ended last and how long the longest of them is.  Where
that length reaches the distance between the two ends, the text holds a
square, and the square is prolonged to its run.

Only stretches in which every word belongs to a repeated group of words can
hold a run.  They are found first, for many texts at once; on ordinary prose
there are next to none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import Words, map_texts, mix, words

SHORTEST = 12  # words of the shortest run


class Automaton:
    """Suffix automaton of a sequence: suffix link and longest string of every state."""

    def __init__(self, sequence: list[int]) -> None:
        self.link, self.longest, self.prefix = [0, 0], [0, 0], []  # state 1 is the root, 0 stands for none
        steps: list[dict[int, int]] = [{}, {}]
        last = 1
        for symbol in sequence:
            new = self._state(steps, self.longest[last] + 1, {})
            at = last
            while at and symbol not in steps[at]:
                steps[at][symbol] = new
                at = self.link[at]
            if not at:
                self.link[new] = 1
            else:
                old = steps[at][symbol]
                if self.longest[old] != self.longest[at] + 1:
                    copy = self._state(steps, self.longest[at] + 1, steps[old].copy())
                    self.link[copy] = self.link[old]
                    self.link[old] = copy
                    while at and steps[at].get(symbol) == old:
                        steps[at][symbol] = copy
                        at = self.link[at]
                    old = copy
                self.link[new] = old
            last = new
            self.prefix.append(new)

    def _state(self, steps: list[dict[int, int]], longest: int, out: dict[int, int]) -> int:
        steps.append(out)
        self.longest.append(longest)
        self.link.append(0)
        return len(steps) - 1


class LastEnds:
    """Link-cut tree over suffix links; every preferred path has one colour, kept at its splay tree's root."""

    def __init__(self, link: list[int]) -> None:
        self.up, self.left, self.right = link.copy(), [0] * len(link), [0] * len(link)
        self.colour = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        above = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        if left[above] == p:
            left[above] = x
        elif right[above] == p:
            right[above] = x
        up[p], up[x] = x, above

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            above = up[p]
            if above and (left[above] == p or right[above] == p):
                self.colour[x] = self.colour[above]  # counts if that was the root
                self._rotate(p if (left[p] == x) == (left[above] == p) else x)
            else:
                self.colour[x] = self.colour[p]
            self._rotate(x)

    def access(self, state: int, colour: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``state`` to the root; yields old colour and deepest state of each piece."""
        x, below = state, 0
        while x:
            self._splay(x)
            cut = self.right[x]
            if cut:
                self.colour[cut] = self.colour[x]
            if self.colour[x] >= 0:
                yield self.colour[x], x
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = colour


def runs(sequence: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least ``shortest`` symbols, in order."""
    automaton = Automaton(sequence)
    ends, n = LastEnds(automaton.link), len(sequence)
    found: dict[tuple[int, int], int] = {}
    reached: dict[int, int] = {}  # end of the last run of each period
    for i, state in enumerate(automaton.prefix):
        for last, deepest in ends.access(state, i):
            period = i - last
            if automaton.longest[deepest] < period or reached.get(period, 0) > i:
                continue
            start, end = i - 2 * period + 1, i + 1
            while start and sequence[start - 1] == sequence[start - 1 + period]:
                start -= 1
            while end < n and sequence[end] == sequence[end - period]:
                end += 1
            reached[period] = end
            if end - start >= shortest:
                found[start, end] = min(period, found.get((start, end), period))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeated_stretches(all_words: Words, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """First word and end of every stretch that can hold a run.

    A run of n words repeats at a distance of at most n / 2, so each of its
    words lies in a group of ``shortest`` / 2 words that occurs again that near.
    """
    size = shortest // 2
    hashes, at = all_words.grams(size)
    keys = mix(hashes + mix(all_words.text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    near = np.full(len(at), np.iinfo(np.int64).max)
    distance = (at[order[1:]] - at[order[:-1]])[again]
    near[order[:-1][again]] = distance
    near[order[1:][again]] = np.minimum(near[order[1:][again]], distance)
    kept = near < np.iinfo(np.int64).max
    while True:
        edge = np.zeros(len(all_words.hash) + 1, np.int64)
        np.add.at(edge, at[kept], 1)
        np.add.at(edge, at[kept] + size, -1)
        inside = np.cumsum(edge[:-1]) > 0
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (all_words.text[1:] != all_words.text[:-1])
        starts = np.flatnonzero(first)
        lengths = np.add.reduceat(inside, starts).astype(np.int64) if len(starts) else starts
        if not len(starts):
            return []
        room = lengths[np.searchsorted(starts, at[kept], "right") - 1]
        far = (2 * near[kept] > room) | (room < shortest)
        if not far.any():
            return list(zip(starts.tolist(), (starts + lengths).tolist()))
        kept[np.flatnonzero(kept)[far]] = False


def _scan(batch: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    texts = batch.column("text")
    w = words(texts, fold_case=False)
    bounds = w.bounds
    found: dict[int, list[dict[str, int]]] = {}
    dropped = np.zeros(len(w.hash), bool)
    for first, end in repeated_stretches(w, shortest):
        codes: dict[bytes, int] = {}
        sequence = [codes.setdefault(w.data[a:b].tobytes(), len(codes)) for a, b in zip(w.start[first:end], w.end[first:end])]
        row = int(w.text[first])
        for start, length, period in runs(sequence, shortest):
            found.setdefault(row, []).append({"start": first + start - int(bounds[row]), "length": length, "period": period})
            dropped[first + start + period:first + start + length] = True
    collapsed = []
    for row in range(batch.num_rows):
        parts = w.data[w.offsets[row]:w.offsets[row + 1]].tobytes().split()
        if row in found:
            gone = dropped[bounds[row]:bounds[row + 1]]
            parts = [part for part, out in zip(parts, gone) if not out]
        collapsed.append(b" ".join(parts))
    per_row = [found.get(row, []) for row in range(batch.num_rows)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.record_batch([batch.column("doc_id"), pa.array(per_row, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
                           names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per document: its runs, and its words with every run cut down to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are compared as written.  Returns ``doc_id``, ``runs`` (start, length and
    period in words, in order of start and period) and ``collapsed``: the
    words left, joined by single spaces.  NULL, empty and short texts have no
    runs.  Repeated rows each give a row.  A text that repeats itself
    throughout takes about a kilobyte of memory a word while it is looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), lambda batch: _scan(batch, shortest),
                     f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = F.array_max(ranked)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(-F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        sha(listed).alias("runs_sha256"), sha(F.col("collapsed")).alias("collapsed_sha256")))
