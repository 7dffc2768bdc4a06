"""Licence scan by canonical digest.

A text is put into a canonical form: lower case, no punctuation, no copyright
lines, one spelling for words that licences write in several ways.  Its digest
is then looked up among those of known licence texts.  Whole documents are
looked up, and so is every single line, since a notice usually has its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.licence_texts import KNOWN_LICENCES
from inboxlens.llm.tables import read_documents

# Lines such as "Copyright (c) 2020 Some Name" name the owner, not the licence.
COPYRIGHT_LINE = r"^\W*(copyright\b.*(\d{4}|\(c\)|©|all rights reserved)|\(c\)|©|all rights reserved).*$"
# Spellings that count as the same word: pattern and what takes its place.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\bsub-license", "sublicense"),
    (r"\bnon-?infringement", "noninfringement"),
    (r"\bmerchantibility", "merchantability"),
    (r"\bauthori[sz]ed", "authorized"),
    (r"\borgani[sz]ation", "organization"),
    (r"https://", "http://"),
    (r"\bv(ersion)?\s*\.?\s*(?=\d)", "version "),
]


def canonical_line(line: Column) -> Column:
    """The words of a line in canonical form; '' for a copyright line or one without words."""
    line = F.lower(line)
    line = F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(line)
    for pattern, word in SPELLINGS:
        line = F.regexp_replace(line, pattern, word)
    return F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def known_digests(spark: SparkSession, licences: Sequence[tuple[str, str]]) -> DataFrame:
    """``(digest, licence)`` of licence texts, in the same canonical form as documents."""
    texts = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(licences)],
                                  "doc_id long, licence string, text string")
    whole = _units(texts.drop("licence")).filter("kind = 'whole text'")
    return (whole.join(texts, "doc_id").groupBy("digest").agg(F.min("licence").alias("licence")))


def _units(docs: DataFrame) -> DataFrame:
    """``(doc_id, kind, digest)`` of each document's whole text and of each of its lines."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"[\r\n]+"), canonical_line)
    lines = F.filter(lines, lambda line: line != "")
    cut = docs.select("doc_id", lines.alias("lines"))
    units = F.concat(F.array(F.struct(F.lit("whole text").alias("kind"), F.array_join("lines", " ").alias("body"))),
                     F.transform("lines", lambda line: F.struct(F.lit("line").alias("kind"), line.alias("body"))))
    return (cut.select("doc_id", F.explode(units).alias("unit")).filter("unit.body != ''")
            .select("doc_id", "unit.kind", F.sha2(F.col("unit.body").cast("binary"), 256).alias("digest")))


def scan_licences(docs: DataFrame, licences: Sequence[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """Known licences that documents consist of or state in a line of their own.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id, licence,
    whole_text, n_lines``: a row per document and licence found, so none for
    documents without one, with a NULL or an empty text.  ``whole_text`` tells
    whether the document is nothing but the licence; ``n_lines`` counts the
    lines that state it.  Repeated rows count together.
    """
    digests = known_digests(docs.sparkSession, licences)
    # One row per given licence text: small whatever the number of documents.
    hits = _units(docs.select("doc_id", "text")).join(F.broadcast(digests), "digest")
    return hits.groupBy("doc_id", "licence").agg(
        F.max(F.col("kind") == "whole text").alias("whole_text"),
        F.sum((F.col("kind") == "line").cast("long")).alias("n_lines"))


def licences_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in all documents of a tables folder."""
    return scan_licences(read_documents(spark, tables_dir))
