"""Cleaning a text corpus for training: five stages, each over all that the one before has kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``docs``.

Stages decide row by row: rows without an id, or with an id that occurs again,
are told apart by their place in the files that ``docs`` is read from.  Of
equal rows one stays.  An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.benchmark_leaks import benchmark_leaks
from inboxlens.llm.exact_copies import exact_copies
from inboxlens.llm.language_id import UNKNOWN, identify_languages
from inboxlens.llm.near_copies import near_copies
from inboxlens.llm.source_mix import mix_sources
from inboxlens.llm.tables import read_documents, read_table
from inboxlens.session import new_run_dir

ROW = "__row"  # id and place of a row
LEAST_SURE = 0.5  # of a text's language; below, no language is likelier than none


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, in order of ``doc_id``."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return docs.withColumn(ROW, F.struct("doc_id", place.alias("place")))


def _judged(rows: DataFrame) -> DataFrame:
    """The columns that operators need, with the row's key as its id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text", *[c for c in ("lang", "source") if c in rows.columns])


def _only(rows: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``found``, or with ``left_anti`` is not."""
    found = found.select(F.col("doc_id").alias("__found"))
    return rows.join(found, F.col(ROW) == F.col("__found"), how).drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: no letter in them, or like none of the languages labelled in ``docs``."""
    lettered = F.col("text").rlike(r"\p{L}")
    if docs.filter(lettered & F.col("lang").isNotNull()).isEmpty():
        return docs.filter(lettered)  # no labels to learn languages from
    rows = _rows(docs)
    found = identify_languages(_judged(rows), F.lit(True))
    return _only(rows, found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _rows(docs)
    return _only(rows, exact_copies(_judged(rows)).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group connected by a similarity of 80 per cent of five-word n-grams."""
    rows = _rows(docs)
    return _only(rows, near_copies(_judged(rows), size=5, percent=80).filter("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    rows = _rows(docs)
    return _only(rows, benchmark_leaks(_judged(rows), read_table(spark, tables_dir, "benchmark")), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents the mix takes, with ``size`` and ``taken`` words (repeats counted).

    A column of ``docs`` with one of these names is replaced.  Draws depend on
    id and text alone, so that reruns agree; equal rows are taken alike.
    """
    rows = docs.drop("size", "taken").withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))
    quality = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    quality = rows.select("doc_id", ROW).join(quality, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    taken = (mix_sources(_judged(rows), quality).filter("taken > 0").groupBy(F.col("doc_id").alias("__found"))
             .agg(F.max("size").alias("size"), F.max("taken").alias("taken")))
    return rows.join(taken, F.col(ROW) == F.col("__found")).drop(ROW, "__found")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; returns what the last one gives."""
    path = new_run_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
