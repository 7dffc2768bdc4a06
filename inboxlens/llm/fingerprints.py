"""Winnowed fingerprints of documents, with SQL expressions only.

A text is cut into words, every run of ``gram`` words in a row is hashed, and
of every ``window`` neighbouring hashes the least is chosen, the rightmost one
of equals.  Each chosen hash is kept with its place, so that any two texts
that share ``gram + window - 1`` words in a row also share a fingerprint, and
the places tell where.  A text without spaces counts as words of ``PIECE``
characters; characters of scripts that do not part words count one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW, PIECE = 5, 4, 16

# Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = "[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
SPACES = r"[\x20\x09-\x0D]+"

# A chosen hash and its place share one long, the hash above: the least long is the least
# hash, and of equal hashes the one furthest right.
PLACES = 1 << 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _steps(last: Column) -> Column:
    """0, 1 ... ``last``; only 0 where ``last`` is negative."""
    return F.sequence(F.lit(0), F.greatest(last, F.lit(0)))


def text_words(text: Column) -> Column:
    """The words of a text in lower case, longer ones in pieces of ``PIECE`` characters."""
    text = F.lower(F.coalesce(text, F.lit("")))
    # The wider pattern looks around every character, so only texts that need it are split by it.
    unspaced = (F.octet_length(text) > F.char_length(text)) & text.rlike(UNSPACED)
    parted = F.when(unspaced, F.split(text, f"{SPACES}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(text, SPACES))

    def pieces(words: Column) -> Column:
        cut = F.flatten(F.transform(words, lambda word: F.split(word, rf"(?<=\G.{{{PIECE}}})")))
        return F.when(F.exists(words, lambda word: F.char_length(word) > PIECE), cut).otherwise(words)
    return F.array_remove(_let(parted, pieces), "")


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of (hash, place), in order of places.

    ``place`` is the number of the gram's first word.  A text of fewer than
    ``gram`` words has one hash, of them all; NULL and texts without a word
    have none.  A to Z count as a to z, as do other capitals.
    """
    hashed = F.transform(text_words(text), lambda word: F.xxhash64(word))

    def grams(words: Column) -> Column:
        def marked(i: Column) -> Column:
            mixed = F.xxhash64(*[F.get(words, i + j) for j in range(gram)])
            return F.shiftrightunsigned(mixed, 32) * PLACES + (PLACES - 1 - i)
        return F.transform(_steps(F.size(words) - gram), marked)

    def least(marks: Column) -> Column:
        return F.transform(_steps(F.size(marks) - window), lambda i: F.array_min(
            F.array(*[F.get(marks, i + j) for j in range(window)])))

    chosen = _let(hashed, lambda words: F.when(F.size(words) > 0, F.array_distinct(_let(grams(words), least))))
    return F.transform(F.coalesce(chosen, F.array().cast("array<bigint>")), lambda mark: F.struct(
        F.shiftright(mark, 31).alias("hash"), (PLACES - 1 - mark % PLACES).cast("int").alias("place")))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints among all their hashes, 0 to 1; 1 if both are empty."""
    shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    every = F.size(F.array_union(left["hash"], right["hash"]))
    return F.when(every == 0, 1.0).otherwise(shared / every)


def as_text(marks: Column) -> Column:
    """A fingerprint as text: ``hash:place`` in hexadecimal and decimal digits, joined by commas."""
    return F.array_join(F.transform(marks, lambda m: F.concat_ws(":", F.lower(F.hex(m["hash"])), m["place"])), ",")


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", gram: int = GRAM,
                     window: int = WINDOW) -> DataFrame:
    """``docs`` with the fingerprint of a text column; every row stays as it is, repeated ones too.

    A column of the same name is replaced.
    """
    return docs.withColumn(name, fingerprint(F.col(text), gram, window))
