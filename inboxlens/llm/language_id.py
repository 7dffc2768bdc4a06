"""Language identification in two steps: the family first, then the language.

Linear support vector machines tell families apart, one against the rest.
Within a family, one machine for each pair of languages votes, which separates
close relatives better than one machine for all.  All of them see how often
each group of three letters occurs (hashed to ``FEATURES`` columns).
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import LOWER, SIGNS, map_texts, mix, text_bytes

FEATURES = 2048
# Labelled documents to learn from, evenly from all languages: about 8 kB each in the task that fits.
TRAINING_DOCUMENTS = 4000
UNKNOWN = "und"
# Languages of one family by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "Germanic": ["en", "de", "nl", "af", "sv", "da", "no", "is"],
    "Romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "Slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
    "Finnic": ["fi", "et"],
    "Indo-Aryan": ["hi", "bn", "pa", "mr", "gu", "ur", "ne"],
    "Turkic": ["tr", "az", "kk", "uz"],
}

# Digits and signs count as one and the same sign, so only letters and word ends matter.
_LETTER = np.where(SIGNS | ((np.arange(256) >= 48) & (np.arange(256) <= 57)), 32, LOWER).astype(np.uint64)


def letter_groups(texts: pa.Array) -> np.ndarray:
    """A row per text: square roots of the shares of its letter groups, of length 1."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(data) > 2:
        code = _LETTER[data]
        group = mix(code[:-2] | code[1:-1] << np.uint64(8) | code[2:] << np.uint64(16)) % np.uint64(FEATURES)
        group = group.astype(np.int64)
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            out[row] = np.bincount(group[start:max(start, end - 2)], minlength=FEATURES)
    total = out.sum(axis=1, keepdims=True)
    return np.sqrt(out / np.maximum(total, 1))


def fit_svm(x: np.ndarray, sign: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a linear machine with squared hinge loss, both signs weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, speed = w, 1.0
    for _ in range(rounds):  # accelerated gradient descent; rows have length sqrt(2), so a step of 1/4 is safe
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - 0.24 * (penalty * ahead - x.T @ (2 * share * slack * sign))
        after = (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead, w, speed = new + (speed - 1) / after * (new - w), new, after
    return w


class LanguageModel:
    """The fitted machines of all families and of all pairs of related languages."""

    def __init__(self, x: np.ndarray, langs: list[str]) -> None:
        family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
        lang = np.array(langs, dtype=object)
        family = np.array([family_of.get(v, v) for v in langs], dtype=object)
        self.families = sorted(set(family))
        self.members = {f: sorted(set(lang[family == f])) for f in self.families}
        self.family_weights = [fit_svm(x, np.where(family == f, 1.0, -1.0).astype(np.float32))
                               for f in self.families] if len(self.families) > 1 else []
        self.pair_weights = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                rows = (lang == a) | (lang == b)
                self.pair_weights[a, b] = fit_svm(x[rows], np.where(lang[rows] == a, 1.0, -1.0).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language of each row, and how sure the machines are that chose it (0 to 1)."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        side = lambda w: x @ w[:-1] + w[-1]
        lang, score = np.full(len(x), self.members[self.families[0]][0], dtype=object), np.ones(len(x))
        family = np.zeros(len(x), np.int64)
        if self.family_weights:
            margins = np.stack([side(w) for w in self.family_weights], axis=1)
            family, score = margins.argmax(axis=1), sure(margins.max(axis=1))
        for number, name in enumerate(self.families):
            members = self.members[name]
            votes = np.zeros((len(x), len(members)))
            for a, b in combinations(range(len(members)), 2):
                p = sure(side(self.pair_weights[members[a], members[b]]))
                votes[:, a] += p / (len(members) - 1)
                votes[:, b] += (1 - p) / (len(members) - 1)
            rows = family == number
            lang[rows] = np.array(members, dtype=object)[votes.argmax(axis=1)[rows]]
            if len(members) > 1:
                score[rows] *= votes.max(axis=1)[rows]
        return lang, score


def fit_languages(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit on about ``training_documents`` rows of ``(doc_id, text, lang)``, drawn by hash; None without any."""
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    part = F.lit(0.0)
    for lang, n in counts.items():
        part = F.when(F.col("lang") == lang, training_documents / len(counts) / n).otherwise(part)
    drawn = known.filter(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) <= part * (1 << 30))

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [r.tobytes() for r in letter_groups(batch.column("text"))]
        return pa.record_batch({"lang": batch.column("lang"), "x": pa.array(rows, pa.binary())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema({"lang": pa.string(), "x": pa.binary()}))
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(rows), FEATURES)
        yield pa.record_batch({"model": pa.array([pickle.dumps(LanguageModel(x, rows["lang"].to_pylist()))], pa.binary())})

    # The sample is bounded, so one task can hold it; only the weights come to the driver.
    rows = map_texts(drawn.select("text", "lang"), features, "lang string, x binary")
    fitted = rows.repartition(1).sortWithinPartitions("lang", "x").mapInArrow(fit, "model binary")
    return pickle.loads(fitted.first().model)


def identify_languages(docs: DataFrame, training: Column, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Language of every document, from its text alone.

    ``docs`` needs ``doc_id, text, lang``.  Only rows where ``training`` is
    true and ``lang`` is not NULL teach.  Returns ``doc_id, lang_pred, score``,
    a row per document.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if no row teaches.
    """
    model = fit_languages(docs.filter(training).select("doc_id", "text", "lang"), training_documents)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
        lang, score = np.full(len(lettered), UNKNOWN, dtype=object), np.zeros(len(lettered))
        if model:
            found, sure = model.predict(letter_groups(batch.column("text")))
            lang[lettered], score[lettered] = found[lettered], sure[lettered]
        return pa.record_batch([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                               ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text", lettered), predict,
                     f"doc_id {id_type}, lang_pred string, score double")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents of a tables folder; a fifth of them (``held_out``) teaches nothing."""
    found = identify_languages(read_documents(spark, tables_dir), ~_held_out())
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
