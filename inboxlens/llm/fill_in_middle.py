"""Fill-in-the-middle training texts: a document cut in three and put in another order.

Cuts fall between tokens, so the tokens of every document must be counted and
the one at a drawn number found.  Texts are parted into chunks where a rolling
hash of their bytes says so, which makes equal passages give equal chunks
wherever they lie.  What a chunk holds (its tokens, its characters and whether
it begins or ends inside a token) is summarised once and kept under the
chunk's own content, so that repeated passages are looked up instead of
counted.  Adding up the summaries of a document gives its tokens and tells in
which chunk a cut lies; only that chunk is then searched.

A token is a word with the white space before it; white space at the end of a
text is one token more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents
from inboxlens.llm.words import BYTE_VALUE, INVERSE, SPACE, powers, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED, RATE, SUFFIX_FIRST = 42, 50, 80  # rates in per cent

REACH = 16           # bytes that decide whether a chunk ends behind them
CHUNK = 1 << 10      # mean length of a chunk in bytes
CACHE = 64_000_000   # bytes of chunks a task remembers before it starts anew


@dataclass(frozen=True)
class Summary:
    """What one chunk adds to its document."""

    ends: np.ndarray  # place behind each word that ends inside the chunk
    opens: bool       # begins with a word's character
    closes: bool      # ends with one: whether the word ends here depends on the next chunk


def summarise(chunk: bytes) -> Summary:
    inside = ~SPACE[np.frombuffer(chunk, np.uint8)]
    return Summary((np.flatnonzero(inside[:-1] & ~inside[1:]) + 1).astype(np.int32), bool(inside[0]), bool(inside[-1]))


class Chunks:
    """Summaries of the chunks seen so far, by their content."""

    def __init__(self, limit: int = CACHE) -> None:
        self.limit, self.held, self.known = limit, 0, {}
        self.asked = self.counted = 0

    def summary(self, chunk: bytes) -> Summary:
        self.asked += 1
        found = self.known.get(chunk)  # equal hashes are not enough: the bytes are compared
        if found is None:
            self.counted += 1
            found = summarise(chunk)
            if self.held > self.limit:
                self.held, self.known = 0, {}
            self.known[chunk] = found
            self.held += len(chunk) + found.ends.nbytes + 300
        return found


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places behind which the last ``REACH`` bytes hash to a chunk's end."""
    if len(data) <= REACH:
        return np.zeros(0, np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(len(data)), out=sums[1:])
    # A window's sum carries the power of its place; taking that out leaves a hash of its bytes alone.
    rolling = (sums[REACH:] - sums[:-REACH]) * powers(len(data), INVERSE)[:len(data) - REACH + 1]
    ends = np.flatnonzero((rolling >> np.uint64(40)) % np.uint64(CHUNK) == 0) + REACH
    return ends[ends < len(data)]


class Tokens:
    """Number of tokens of one text, and where each ends."""

    def __init__(self, text: bytes, ends: np.ndarray, chunks: Chunks) -> None:
        edges = [0, *ends.tolist(), len(text)] if text else [0]
        self.starts = edges[:-1]
        self.parts = [chunks.summary(text[a:b]) for a, b in zip(edges, edges[1:])]
        self.text = text
        counts = []
        for part, following in zip(self.parts, [*self.parts[1:], None]):
            counts.append(len(part.ends) + (part.closes and not (following and following.opens)))
        self.up_to = np.cumsum([0, *counts])
        words = int(self.up_to[-1])
        self.count = words + bool(self.parts and not self.parts[-1].closes)

    def end(self, number: int) -> int:
        """Place behind the first ``number`` tokens, in bytes."""
        if number == 0:
            return 0
        if number > self.up_to[-1]:
            return len(self.text)
        at = int(np.searchsorted(self.up_to, number)) - 1
        within, part = number - int(self.up_to[at]) - 1, self.parts[at]
        if within < len(part.ends):
            return self.starts[at] + int(part.ends[within])
        return self.starts[at + 1] if at + 1 < len(self.starts) else len(self.text)


def _rearranged(text: bytes, first: int, second: int, suffix_first: bool) -> tuple[bytes, int, int]:
    """The text in its new order, and the characters of its prefix and middle."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out = (s + suffix + p + prefix if suffix_first else p + prefix + s + suffix) + m + middle
    return out, len(prefix.decode()), len(middle.decode())


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = Chunks()
    for whole in batches:
        for batch in slices(whole, "text"):
            data, offsets = text_bytes(batch.column("text"))
            draws = [batch.column(f"draw{i}").to_pylist() for i in range(4)]
            rows = []
            for row in range(batch.num_rows):
                part = data[offsets[row]:offsets[row + 1]]
                text = part.tobytes()
                tokens = Tokens(text, chunk_ends(part), chunks)
                n, (a, b, plain, order) = tokens.count, (d[row] for d in draws)
                if plain or not text:
                    rows.append((n, "plain", None, None, text))
                    continue
                first, second = sorted((a % (n + 1), b % (n + 1)))
                out, p, m = _rearranged(text, tokens.end(first), tokens.end(second), bool(order))
                rows.append((n, "spm" if order else "psm", p, m, out))
            n, form, p, m, out = zip(*rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(p, pa.int64()),
                                   pa.array(m, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: its text as it is (``plain``) or rearranged around a middle part.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  All
    draws come from the SHA-256 of seed and ``doc_id``, so reruns agree and
    rows of one id are cut alike.  Of all texts, ``rate`` per cent are
    rearranged, and of these ``suffix_first`` per cent begin with the suffix
    (``spm``), the others with the prefix (``psm``).  Empty texts, NULL and
    texts that hold one of the three markers stay plain.  Returns ``doc_id,
    n`` (tokens), ``form, prefix_chars, middle_chars`` (NULL if plain) and
    ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = docs.select("doc_id", text.alias("text"), draw[0].alias("draw0"), draw[1].alias("draw1"),
                       (marked | (draw[2] % 100 >= rate)).alias("draw2"), (draw[3] % 100 < suffix_first).alias("draw3"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_transform, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The document's text, read back from a rearranged one."""
    def between(start: str, end: str) -> Column:
        begin = F.locate(start, output) + len(start)
        return F.substring(output, begin, F.locate(end, output) - begin)

    def after(start: str) -> Column:
        return F.substring(output, F.locate(start, output) + len(start), F.char_length(output))
    middle = after(MIDDLE)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def digests_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts and digests of all documents of a tables folder; the restored digest is that of the text itself."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_documents(spark, tables_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
        sha(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))
