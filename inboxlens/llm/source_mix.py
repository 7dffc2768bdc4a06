"""Mixing sources to target weights.

Each source gets a budget of words.  As many whole epochs of a source as fit
its budget come first; the rest is filled by weighted sampling without
replacement after Efraimidis and Spirakis: every document draws an exponential
key scaled by its quality weight, and documents are taken in key order until
their summed sizes reach the rest.

A running sum over one source in one task would break on a source that holds a
third of all documents.  Keys are therefore cut into ranges of about
``RANGE_ROWS`` documents each, whose totals are summed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.llm.tables import read_documents, read_table
from inboxlens.session import new_run_dir

WORD = "[^\\x20\\x09-\\x0D]+"
RANGE_ROWS = 500
# Sampling weight of documents labelled good, not labelled, and labelled poor.
GOOD, UNKNOWN, POOR = 2.0, 1.0, 0.5


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add each source's ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source's size;
    what is above goes to the other sources by weight.  A source is held at
    that limit if the level (words per unit of weight) which remains for it,
    after all sources with a lower limit per weight, is at least its own limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - used)
    levels = limited.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    share = F.coalesce(F.max(open_level).over(everything) * F.col("weight"), F.col("limit"))
    return levels.withColumn("target", F.least("limit", share)).select("source", "source_size", "docs", "target")


def _uniform(seed: int) -> Column:
    """A number between 0 and 1 drawn from the document's id, the same in every run."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, labels: DataFrame | None = None, weights: Sequence[float] = (1, 2, 3),
                most: float = 3.0, seed: int = 1) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    ``docs`` needs ``doc_id, text, source``; ``labels`` may hold ``doc_id,
    quality`` (1 good, 0 poor).  Returns ``doc_id, size, source_size, target,
    taken``, a row per document.  ``taken`` counts repeats, so a document taken
    twice whole has twice its size; the document at the end of a source's
    budget gives only its first words.  A NULL or empty text has size 0 and
    gives nothing; NULL is a source of its own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                        .cast("long").alias("size"))
    weight = F.lit(UNKNOWN)
    if labels is not None:
        judged = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
        sized = sized.join(judged, "doc_id", "left")
        weight = F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, POOR).otherwise(UNKNOWN)
    path = f"{new_run_dir(spark, 'source-mix')}/sizes"
    (sized.select("doc_id", "source", "size", (-F.log(_uniform(seed)) / weight).alias("key"))
     .write.parquet(path))
    sized = spark.read.parquet(path)

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "of_source")
    # Keys of the least weight are spread evenly over the ranges, others at most GOOD / POOR times as densely.
    ranges = F.ceil(F.col("docs") / RANGE_ROWS)
    keyed = (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("range", F.floor((1 - F.exp(-POOR * F.col("key"))) * ranges)))
    ordered = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .select(F.col("source").alias("of_source"), F.col("range").alias("of_range"),
                      F.coalesce(F.sum("range_size").over(ordered), F.lit(0)).alias("range_start")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (keyed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("range_start") - F.col("start")
    taken = epochs * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents of a tables folder, sources weighing 1, 2, 3 in turn."""
    return mix_sources(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
