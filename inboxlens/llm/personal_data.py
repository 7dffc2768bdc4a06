"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find what is written by the book.  A semi-Markov
conditional random field finds the rest, such as a phone number without its
plus sign.  It looks at runs of tokens that hold digits or an at sign, scores
every stretch of up to ``LONGEST`` tokens as a whole, and picks the best
division of the run into entities and plain tokens by dynamic programming.
It learns from the patterns' finds in the documents themselves, and from
other ways to write them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import map_texts

KINDS = ["email", "ip", "card", "phone"]
LONGEST = 6
# Documents to learn from; of each, at most this many runs of tokens.
TRAINING_DOCUMENTS = 1500
RUNS_PER_DOCUMENT = 20

LOCAL_SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that does not match from its start does not match from within either.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
WARM = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the digits carry a valid check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """Entities by pattern and check, by kind and start."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_SIGNS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            out.append((0, start, end))
        at = text.find("@", end)
    if not DIGITS.search(text):
        return out
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold a digit or an at sign, or stand beside a lone at sign."""
    run, last, lone = [], None, False
    if not WARM.search(text):
        return
    for m in TOKEN.finditer(text):
        warm = WARM.search(m[0]) is not None
        if m[0] == "@" and last and run[-1:] != [last]:
            run.append(last)
        if warm or lone:
            run.append(m.span())
        elif run:
            yield run
            run = []
        last, lone = m.span(), m[0] == "@"
    if run:
        yield run


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch without the signs around it; a leading plus or bracket stays."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


def features(part: str, before: str) -> list[str]:
    """What the field knows of a stretch of text as a whole, and of the word before it."""
    digits = _digits(part)
    numbers = part.split(".")
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", part))
    only = not re.search(r"[^\W\d_]", part)
    out = ["always", f"shape {shape[:16]}", f"before {before[-12:].lower()}", f"numeric {only}",
           f"digits {min(len(digits), 20)} {only}", f"at {part.count('@')} {'.' in part.rpartition('@')[2]}"]
    if only:
        out += [f"start {part[0] if part[0] in '+(' else part[:2] if part[:2] == '00' else ''} {8 < len(digits) < 16}",
                f"check {13 <= len(digits) <= 19 and luhn(digits)}",
                f"four {len(numbers) == 4 and all(n.isdigit() and len(n) < 4 and int(n) < 256 for n in numbers)}"]
    return out


class SpanField:
    """Weights of a semi-Markov conditional random field over stretches of tokens."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))

    def stretches(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, tuple[int, int], list[str]]]:
        """Every stretch of the run: first token, token after it, its text span and its features."""
        out = []
        for i in range(len(run)):
            head = text[max(0, run[i][0] - 14):run[i][0]].split()
            for j in range(i + 1, min(i + LONGEST, len(run)) + 1):
                start, end = trimmed(text, run[i][0], run[j - 1][1])
                if start < end:
                    out.append((i, j, (start, end), features(text[start:end], head[-1] if head else "")))
        return out

    def scores(self, found: list[str]) -> list[float]:
        rows = [self.weights[f] for f in found if f in self.weights]
        return [sum(column) for column in zip(*rows)] if rows else [0.0] * len(KINDS)

    def learn(self, text: str, run: list[tuple[int, int]], spans: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the likelihood of the run's true division."""
        parts = [(i, j, span, found, self.scores(found)) for i, j, span, found in self.stretches(text, run)]
        n = len(run)
        ahead, after = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        starts, ends = defaultdict(list), defaultdict(list)
        for i, j, _, _, score in parts:
            for s in score:
                starts[i].append((j, s))
                ends[j].append((i, s))
        for k in range(1, n + 1):  # a plain token scores 0
            ahead[k] = ahead[k - 1]
            for i, s in ends[k]:
                ahead[k] = add(ahead[k], ahead[i] + s)
        for k in range(n - 1, -1, -1):
            after[k] = after[k + 1]
            for j, s in starts[k]:
                after[k] = add(after[k], after[j] + s)
        for i, j, span, found, score in parts:
            true = spans.get(span)
            for kind in range(len(KINDS)):
                step = rate * ((kind == true) - math.exp(ahead[i] + score[kind] + after[j] - ahead[n]))
                if abs(step) > 1e-4:
                    for f in found:
                        self.weights[f][kind] += step

    def divide(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """Entities of the most probable division of a run."""
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)] + [(-math.inf, 0, None)] * len(run)
        ends = defaultdict(list)
        for i, j, span, found in self.stretches(text, run):
            ends[j].append((i, span, self.scores(found)))
        for k in range(1, len(run) + 1):
            best[k] = (best[k - 1][0], k - 1, None)
            for i, span, score in ends[k]:
                kind = max(range(len(KINDS)), key=score.__getitem__)
                if best[i][0] + score[kind] > best[k][0]:
                    best[k] = (best[i][0] + score[kind], i, (kind, *span))
        out, k = [], len(run)
        while k:
            _, k, span = best[k]
            out += [span] if span else []
        return out


def rewritten(kind: int, part: str) -> str:
    """The same entity as people also write it."""
    if kind == 0:
        return part.replace("@", " @ ")
    if kind == 2:
        return ".".join(re.findall(r"[0-9]{1,4}", _digits(part)))
    return "00" + part[1:] if kind == 3 else part


def fit_field(texts: list[str], sweeps: int = 4) -> SpanField:
    """Learn from the patterns' finds in some texts, as they stand and rewritten."""
    examples = []
    for text in texts:
        found = pattern_spans(text)
        taken = {(start, end): kind for kind, start, end in found}
        examples += [(text, run[:50], taken) for _, run in zip(range(RUNS_PER_DOCUMENT), runs(text))]
        for kind, start, end in found[:RUNS_PER_DOCUMENT]:
            head, part = text[max(0, start - 30):start].rpartition(" ")[0] + " ", rewritten(kind, text[start:end])
            other = head + part + " " + text[end:end + 30].partition(" ")[2]
            place = {(len(head), len(head) + len(part)): kind}
            examples += [(other, run, place) for run in runs(other) if run[0][0] <= len(head) < run[-1][1]]
    field = SpanField()
    for sweep in range(sweeps):
        for text, run, spans in examples:
            field.learn(text, run, spans, 0.2 / (1 + sweep))
    return field


def with_added(text: str, found: list[Span], weights: SpanField) -> list[Span]:
    """The patterns' finds and those of the field that touch none of them."""
    taken = sorted((start, end) for _, start, end in found)
    furthest, reach = [], 0
    for _, end in taken:
        furthest.append(reach := max(reach, end))
    added = []
    for run in runs(text):
        for kind, start, end in weights.divide(text, run):
            before = bisect_left(taken, (end, 0))
            if not before or furthest[before - 1] <= start:
                added.append((kind, start, end))
    return sorted(found + added)


def find_personal_data(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id, text``.  Returns ``doc_id``, ``patterns`` (what
    patterns find) and ``spans`` (those and what the field adds), a row per
    document.  Both are arrays of ``kind, start, end`` by kind as in ``KINDS``
    and start; positions count characters, the end is exclusive.  A NULL or
    empty text has none.  The field learns from about ``training_documents``
    documents with a digit or an at sign, drawn by hash; very long ones only
    get searched.
    """
    docs = docs.select("doc_id", "text")
    warm = docs.filter(F.col("text").rlike("[0-9@]"))
    share = training_documents / max(1, warm.count())
    drawn = warm.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= share * (1 << 30))
    texts = [r.text for r in drawn.filter(F.length("text") <= 20_000).select("text").orderBy("text").collect()]
    weights = dict(fit_field(texts).weights)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        field = SpanField()
        field.weights.update(weights)
        both = []
        for text in batch.column("text").to_pylist():
            found = pattern_spans(text or "")
            both.append((found, with_added(text or "", found, field)))
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        named = lambda part: pa.array([[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in row[part]]
                                       for row in both], spans)
        return pa.record_batch([batch.column("doc_id"), named(0), named(1)], ["doc_id", "patterns", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(docs, find, f"doc_id {id_type}, patterns {span}, spans {span}")


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents of a tables folder."""
    found = find_personal_data(read_documents(spark, tables_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("patterns", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("patterns").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
