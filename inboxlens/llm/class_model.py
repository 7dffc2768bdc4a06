"""Scoring texts with a class-based bigram model after Brown.

Words fall into classes.  A text is as probable as its sequence of classes
times each word's share of its class.  Exchange clustering finds the classes:
each word moves to the class that makes the training text most probable, until
few words move.  The ``CLUSTERED`` most frequent words are placed first, one by
one, while all others stand together with the words that end alike.  Then each
other word moves to its own best class, given the classes before and after it.
Only words unseen in training keep the class of their ending.

Word counts and classes cover all training documents.  The ``HEAD`` most
frequent words are looked up in memory by every task; the rest, a few per cent
of all tokens, are joined with their counts and classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import map_texts, mix, slices, words
from inboxlens.session import new_run_dir

CLASSES = 64
CLUSTERED = 2048
HEAD = 1 << 18
ENDINGS = 256
SWEEPS = 8
END = np.uint64(0)  # the token after the last word of a text


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, and where each text's begin; each text closes with ``END``.

    The low byte of a word's token tells its ending.
    """
    found = words(texts)
    last = found.data[found.end - 1].astype(np.uint64)
    before = np.where(found.end - found.start > 1, found.data[found.end - 2], 0).astype(np.uint64)
    ending = mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)
    token = (found.hash | np.uint64(1 << 63)) & ~np.uint64(ENDINGS - 1) | ending
    bounds = found.bounds + np.arange(len(texts) + 1)
    out = np.full(bounds[-1], END, np.uint64)
    out[np.arange(len(token)) + found.text] = token
    return out, bounds


def count_tokens(training: DataFrame) -> DataFrame:
    """``(token, n)`` over all texts."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        token, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        return pa.record_batch({"token": token.view(np.int64), "n": n})
    return map_texts(training.select("text"), count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _most_frequent(vocabulary: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` tokens, all those above some count, in token order with their counts and classes."""
    least, total = 1, 0
    for r in vocabulary.groupBy("n").agg(F.count(F.lit(1)).alias("tokens")).orderBy(F.desc("n")).toLocalIterator():
        total += r.tokens
        if total > most:
            least = r.n + 1
            break
    rows = vocabulary.filter(F.col("n") >= least).toArrow()
    token = rows.column("token").to_numpy().view(np.uint64)
    order = np.argsort(token)
    return token[order], rows.column("n").to_numpy()[order], rows.column("class").to_numpy()[order]


@dataclass
class Types:
    """What is clustered: single frequent words, and all other words by their ending."""

    single: np.ndarray

    def of(self, token: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.single, token).clip(max=max(0, len(self.single) - 1))
        known = self.single[at] == token if len(self.single) else np.zeros(len(token), bool)
        return np.where(known, at, len(self.single) + (token % np.uint64(ENDINGS)).astype(np.int64))

    @property
    def size(self) -> int:
        return len(self.single) + ENDINGS


def count_pairs(training: DataFrame, types: Types) -> np.ndarray:
    """How often each type follows each other one: a table of fixed size, summed over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(types.size ** 2, np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                token, _ = tokens(piece.column("text"))
                kind = types.of(np.concatenate([[END], token]))
                total += np.bincount(kind[:-1] * types.size + kind[1:], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.record_batch({"pair": pair, "n": total[pair]})

    rows = (training.select("text").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(types.size ** 2)
    out[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return out.reshape(types.size, types.size)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each type, found by moving one type at a time to its best class."""
    total = pairs.sum(axis=0)
    order = np.argsort(-total, kind="stable")
    order = order[total[order] > 0]
    of = np.zeros(len(pairs), np.int64)
    of[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[of]
    grid = member.T @ pairs @ member
    mass = member.T @ total
    for _ in range(sweeps):
        moved = 0
        for t in order:
            after = np.bincount(of, weights=pairs[t], minlength=classes)
            ahead = np.bincount(of, weights=pairs[:, t], minlength=classes)
            own, old = pairs[t, t], of[t]
            after[old] -= own
            ahead[old] -= own
            grid[old] -= after
            grid[:, old] -= ahead
            grid[old, old] -= own
            mass[old] -= total[t]
            gain = (_entropy(grid + after) - _entropy(grid)).sum(axis=1)
            gain += (_entropy(grid + ahead[:, None]) - _entropy(grid)).sum(axis=0)
            inner = np.diag(grid)
            gain += _entropy(inner + after + ahead + own) + _entropy(inner) - _entropy(inner + after) - _entropy(inner + ahead)
            gain -= 2 * (_entropy(mass + total[t]) - _entropy(mass))
            new = int(np.argmax(gain))
            grid[new] += after
            grid[:, new] += ahead
            grid[new, new] += own
            mass[new] += total[t]
            of[t] = new
            moved += new != old
        if moved <= len(order) // 200:
            break
    return of


def best_classes(grid: np.ndarray, old: np.ndarray, after: np.ndarray, ahead: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Best class of each word by the gain of ``exchange_classes``, if it alone leaves its class ``old``.

    ``grid`` counts how often each class follows each other one.  A row of
    ``after`` and ``ahead`` counts the classes after and before a word, and
    ``own`` how often the word follows itself, which the two leave out.
    """
    each, own = np.arange(len(old)), own[:, None]
    total = after.sum(axis=1, keepdims=True) + own

    def side(grid: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        word, kind = np.nonzero(near)
        n = near[word, kind][:, None]
        rest = grid.T[kind]
        rest[np.arange(len(word)), old[word]] -= n[:, 0]
        inside = np.flatnonzero(kind == old[word])
        rest[inside] -= far[word[inside]]
        rest[inside, kind[inside]] -= own[word[inside], 0]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(near.shape)
        if len(first):
            out[word[first]] = np.add.reduceat(_entropy(rest + n) - _entropy(rest), first)
        return out

    gain = side(grid, after, ahead) + side(grid.T, ahead, after)
    inner = np.tile(np.diag(grid), (len(old), 1))
    inner[each, old] -= after[each, old] + ahead[each, old] + own[:, 0]
    gain += _entropy(inner + after + ahead + own) + _entropy(inner) - _entropy(inner + after) - _entropy(inner + ahead)
    mass = np.tile(grid.sum(axis=0), (len(old), 1))
    mass[each, old] -= total[:, 0]
    return np.argmax(gain - 2 * (_entropy(mass + total) - _entropy(mass)), axis=1)


def class_other_words(training: DataFrame, types: Types, of: np.ndarray, grid: np.ndarray) -> DataFrame:
    """``(token, n, class)`` of all words outside ``types.single``, each moved to its best class."""
    sides = CLASSES + 1  # the last stands for the word itself

    def neighbours(batch: pa.RecordBatch) -> pa.RecordBatch:
        token, _ = tokens(batch.column("text"))
        kind = types.of(token)
        near = lambda by: np.where(np.roll(token, by) == token, CLASSES, np.roll(of[kind], by))
        at = np.flatnonzero(kind >= len(types.single))
        word, which = np.unique(token[at], return_inverse=True)
        found, n = np.unique((which * sides + near(1)[at]) * sides + near(-1)[at], return_counts=True)
        return pa.record_batch({"token": word[found // sides ** 2].view(np.int64), "near": found % sides ** 2, "n": n})

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                size, found = batch.num_rows, batch.column("found")
                word = np.repeat(np.arange(size), found.value_lengths().to_numpy())
                near, n = (x.to_numpy() for x in found.flatten().flatten())
                table = lambda side: np.bincount(word * sides + side, n, size * sides).reshape(size, sides)
                ahead, after = table(near // sides), table(near % sides)
                token = batch.column("token").to_numpy().view(np.uint64)
                best = best_classes(grid, of[types.of(token)], after[:, :-1], ahead[:, :-1], after[:, -1])
                yield pa.record_batch({"token": batch.column("token"), "n": after.sum(axis=1).astype(np.int64), "class": best})

    return (map_texts(training.select("text"), neighbours, "token long, near long, n long").repartition(F.col("token"))
            .groupBy("token", "near").agg(F.sum("n").alias("n"))
            .groupBy("token").agg(F.collect_list(F.struct("near", "n")).alias("found"))
            .mapInArrow(move, "token long, n long, class long"))


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts in a row, and where each text's begin."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])


def _binary(classes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = classes.astype(np.uint8).tobytes()
    return pa.array([data[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())


def class_texts(docs: DataFrame, vocabulary: DataFrame, types: Types, of: np.ndarray, head: int, work: str) -> DataFrame:
    """Each row of ``docs`` with the classes of its tokens, a byte each, in place of ``text``.

    Adds ``n_tokens``, ``n_known`` and ``seen``, the sum of log10(count + 1).
    """
    known, known_n, known_class = _most_frequent(vocabulary, head)

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        token, bounds = tokens(batch.column("text"))
        kind, seen, found = of[types.of(token)], np.zeros(len(token)), np.zeros(len(token), bool)
        if len(known):
            at = np.searchsorted(known, token).clip(max=len(known) - 1)
            found = known[at] == token
            kind, seen = np.where(found, known_class[at], kind), np.where(found, np.log10(known_n[at] + 1.0), 0)
        sums = lambda x: np.add.reduceat(x, bounds[:-1])
        rare = np.flatnonzero(~found)
        place = rare - np.repeat(bounds[:-1], np.diff(np.searchsorted(rare, bounds)))
        lists = lambda x: pa.ListArray.from_arrays(np.searchsorted(rare, bounds).astype(np.int32), pa.array(x))
        return pa.record_batch([
            batch.column("row"), batch.column("doc_id"), batch.column("teaches"), pa.array(np.diff(bounds)),
            pa.array(sums(found.astype(np.int64))), pa.array(sums(seen)), _binary(kind, bounds),
            lists(place), lists(token[rare].view(np.int64))],
            ["row", "doc_id", "teaches", "n_tokens", "n_head", "seen", "classes", "place", "token"])

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, bounds = _sequences(batch.column("classes"))
            kind, rare = kind.copy(), batch.column("rare")
            sizes = rare.value_lengths().fill_null(0).to_numpy()
            place, other = (x.to_numpy() for x in rare.flatten().flatten())
            kind[np.repeat(bounds[:-1], sizes) + place] = other
            yield pa.record_batch([*batch.columns[:-2], _binary(kind, bounds)], [*batch.schema.names[:-2], "classes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    plain = f"row long, doc_id {id_type}, teaches boolean, n_tokens long, "
    map_texts(docs, look_up, plain + "n_head long, seen double, classes binary, place array<long>, token array<long>"
              ).write.parquet(f"{work}/looked-up")
    texts = docs.sparkSession.read.parquet(f"{work}/looked-up")
    rare = (texts.select("row", F.inline(F.arrays_zip("place", "token"))).join(vocabulary, "token").groupBy("row")
            .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_seen"),
                 F.collect_list(F.struct("place", "class")).alias("rare")))
    return texts.join(rare, "row", "left").select(
        "row", "doc_id", "teaches", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))).alias("seen"), "classes", "rare",
    ).mapInArrow(fill_in, plain + "n_known long, seen double, classes binary")


def count_steps(texts: DataFrame, end: int) -> np.ndarray:
    """How often each class follows each other one; ``end`` is the class before a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 2, np.int64)
        for batch in batches:
            kind = np.concatenate([[end], _sequences(batch.column("classes"))[0]]).astype(np.int64)
            total += np.bincount(kind[:-1] * CLASSES + kind[1:], minlength=len(total))
        yield pa.record_batch({"pair": np.arange(len(total)), "n": total})

    out = np.zeros(CLASSES ** 2)
    for r in texts.select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[r.pair] = r.n
    return out.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, training: Column, head: int = HEAD, clustered: int = CLUSTERED) -> DataFrame:
    """Log10 probability of every text under the class model and under single word counts.

    ``docs`` needs ``doc_id, text``; rows where ``training`` is true teach.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, a
    row per document.  Tokens are the words, A to Z lower-cased, and one end;
    a NULL or empty text is just the end.  ``n_known`` counts tokens seen in
    training.  Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "class-model")
    teaching = docs.filter(training)
    count_tokens(teaching).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    frequent = counts.orderBy(F.desc("n"), "token").limit(clustered).toArrow().column("token").to_numpy().view(np.uint64)
    types = Types(np.union1d(frequent, [END]))
    pairs = count_pairs(teaching, types)
    of = exchange_classes(pairs)
    end = int(of[types.of(np.array([END]))][0])

    member = np.eye(CLASSES)[of]
    placed = spark.createDataFrame(list(zip(types.single.view(np.int64).tolist(), of.tolist())), "token long, class long")
    (counts.join(F.broadcast(placed), "token").select("token", "n", "class")
     .unionByName(class_other_words(teaching, types, of, member.T @ pairs @ member)).write.parquet(f"{work}/vocabulary"))
    vocabulary = spark.read.parquet(f"{work}/vocabulary")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(training, F.lit(False)).alias("teaches"), "text")
    class_texts(rows, vocabulary, types, of, head, work).write.parquet(f"{work}/classed")
    texts = spark.read.parquet(f"{work}/classed")

    tokens_of, distinct_of = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect():
        tokens_of[r["class"]], distinct_of[r["class"]] = r.n, r.distinct
    total, distinct = int(tokens_of.sum()), int(distinct_of.sum())
    grid = count_steps(texts.filter("teaches"), end)
    share = (grid.sum(axis=0) + 1) / (grid.sum() + CLASSES)
    step = np.log10((grid + CLASSES * share) / (grid.sum(axis=1, keepdims=True) + CLASSES))
    word_share, base_share = -np.log10(tokens_of + distinct_of + 1), -np.log10(total + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            kind, bounds = _sequences(batch.column("classes"))
            before = np.concatenate([[end], kind[:-1]])  # the token before a text is an end
            steps = np.add.reduceat(step[before, kind] + word_share[kind], bounds[:-1])
            seen, size = batch.column("seen").to_numpy(), np.diff(bounds)
            yield pa.record_batch([*batch.columns[:3], pa.array(np.full(len(size), total)), pa.array(seen + size * base_share),
                                   pa.array(seen + steps)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "n_tokens", "n_known", "seen", "classes").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def scores_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents of a tables folder; a seventh of them (``held_out``) teaches nothing."""
    scored = score_texts(read_documents(spark, tables_dir), ~_held_out())
    return scored.select("doc_id", _held_out().alias("held_out"), *scored.columns[1:])
