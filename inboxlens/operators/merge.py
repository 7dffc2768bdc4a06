"""Upsert by key on plain Parquet tables.

``merge_rows`` is the pure merge: every target row whose key is absent from
the source, plus every source row (keys compare NULL-safe).  Matched rows take all source values,
nothing is deleted and there is no recency test unless ``order`` is given,
in which case the greater (or lesser) version wins whichever side it is on.

``upsert_table`` writes the merge back.  On a partitioned table only the
partitions the merge touches are rewritten: those holding a matched key and
those the source writes into.  A daily merge therefore costs the day's rows
plus the partitions its keys already live in, not the whole table.  Spark
writes new partitions beside the old ones and swaps them in when all are
complete, so they are merged from the old ones in one pass.

A table cannot be replaced whole while it is being read, so there the merged
rows go to a folder beside it first.  This happens on tables without
partitions, and if a touched partition would be left empty (every row moved
to another partition), which dynamic overwrite cannot express.  If a run
stops while it replaces the whole table, the next merge finds the complete
merged rows beside a table without its success marker and puts them in place
first.  This is single-writer and not atomic; a table format with row-level
MERGE (Delta, Iceberg) would replace both steps with one commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators.dedup import pick_per_key
from inboxlens.sources.tables import overwrite_partitions, overwrite_table, path_exists


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               order: Sequence[str] | None = None, keep_latest: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` (see module doc)."""
    source = source.select(*target.columns)
    if order is None:
        seen = source.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()
        same = None
        for k in keys:
            test = target[k].eqNullSafe(seen[f"__key_{k}"])
            same = test if same is None else same & test
        kept = target.join(seen, same, "left_anti")
        return kept.unionByName(source)
    both = target.unionByName(source)
    return pick_per_key(both, keys, order, latest=keep_latest)


def _together(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rows of one partition in few tasks, so that the table does not get a file per task and partition."""
    return df.hint("rebalance", F.col(partition_by)) if partition_by else df


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether the last whole write of a table came to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                 partition_by: str | None = None, order: Sequence[str] | None = None,
                 keep_latest: bool = True) -> DataFrame:
    """Merge ``source`` into the table at ``path`` and write the result back.

    A missing target counts as empty.  Returns the table as read back.
    """
    schema = source.schema
    whole = path.rstrip("/") + "__merged"
    if _complete(spark, whole) and not _complete(spark, path):
        overwrite_table(spark.read.schema(schema).parquet(whole).select(*source.columns), path, partition_by)
    if path_exists(spark, path):
        target = spark.read.schema(schema).parquet(path).select(*source.columns)
        staging = path.rstrip("/") + "__staging"
        if partition_by and _upsert_touched_partitions(spark, target, source, path, staging, keys,
                                                       partition_by, order, keep_latest):
            return spark.read.schema(schema).parquet(path)
        merged = merge_rows(target, source, keys, order, keep_latest)
        overwrite_table(_together(merged, partition_by), whole, partition_by)
        staged = spark.read.schema(schema).parquet(whole).select(*source.columns)
        overwrite_table(staged, path, partition_by)
        overwrite_table(spark.createDataFrame([], schema), whole)  # the copy has served
    else:
        first = source if order is None else pick_per_key(source, keys, order, latest=keep_latest)
        overwrite_table(_together(first, partition_by), path, partition_by)
    return spark.read.schema(schema).parquet(path)


def _in_values(c: str, values: list) -> F.Column:
    present = [v for v in values if v is not None]
    test = F.col(c).isin(present) if present else F.lit(False)
    return test | F.col(c).isNull() if None in values else test


def _upsert_touched_partitions(spark: SparkSession, target: DataFrame, source: DataFrame,
                               path: str, staging: str, keys: Sequence[str], partition_by: str,
                               order: Sequence[str] | None, keep_latest: bool) -> bool:
    """Rewrite only the partitions a merge touches; False if that cannot work.

    One aggregate over the target finds, per partition, whether it holds a
    source key and whether all of its rows do; the source adds the
    partitions it writes into.  The collected list is bounded by the number
    of partitions (days), not by rows.  A partition whose every row is
    replaced and that receives no source row would be left empty, which
    dynamic overwrite cannot express, so the caller rewrites the whole table
    then.  With an explicit ``order`` a matched target row may win over the
    source row, so whether such a partition empties is only known from the
    merged rows, which are staged and checked first in that case.
    """
    seen = (source.select(*[F.col(k).alias(f"__key_{k}") for k in keys]).distinct()
            .withColumn("__hit", F.lit(True)))
    same = None
    for k in keys:
        test = target[k].eqNullSafe(seen[f"__key_{k}"])
        same = test if same is None else same & test
    flagged = target.join(seen, same, "left").select(
        partition_by, F.col("__hit").isNotNull().alias("__hit"))
    per_part = (flagged.groupBy(partition_by)
                .agg(F.max("__hit").alias("__any"), F.min("__hit").alias("__all"))
                .filter("__any")
                .select(partition_by, "__all", F.lit(False).alias("__fed")))
    fed = source.select(partition_by).distinct().select(
        partition_by, F.lit(False).alias("__all"), F.lit(True).alias("__fed"))
    rows = per_part.unionByName(fed).collect()
    touched = sorted({r[0] for r in rows}, key=lambda v: (v is None, v))
    fed_parts = {r[0] for r in rows if r["__fed"]}
    at_risk = {r[0] for r in rows if r["__all"]} - fed_parts
    if at_risk and order is None:
        return False
    merged = merge_rows(target.filter(_in_values(partition_by, touched)), source, keys, order,
                        keep_latest)
    if not at_risk:
        overwrite_partitions(_together(merged, partition_by), path, partition_by)
        return True
    overwrite_table(_together(merged, partition_by), staging, partition_by)
    staged = spark.read.schema(source.schema).parquet(staging).select(*source.columns)
    left = {r[0] for r in staged.select(partition_by).distinct().collect()}
    if not at_risk <= left:
        return False
    overwrite_partitions(staged, path, partition_by)
    return True


def upsert_located(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str],
                   partition_by: str, held: Sequence, fed: Sequence | None = None) -> None:
    """Upsert ``source`` when the partitions holding its keys are already known.

    ``held`` lists the target partitions where the current rows of the
    source's keys live, for instance from a key index a backfill computes
    once.  Only those partitions and the ones the source writes into are
    listed, read and rewritten, so a daily merge costs the day's rows and
    the partitions it moves keys out of, with no scan of the whole table.
    Partition values must print as their folder names (dates, numbers,
    plain words).  The caller must know that no held partition is left
    without rows; ``upsert_table`` handles that case.  ``fed`` lists the
    partitions the source writes into when the caller knows them.
    """
    if fed is None:
        fed = [r[0] for r in source.select(partition_by).distinct().collect()]
    folders = [f"{path.rstrip('/')}/{partition_by}={v}" for v in sorted(set(held) | set(fed))]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        overwrite_partitions(source, path, partition_by)
        return
    target = (spark.read.schema(source.schema).option("basePath", path).parquet(*folders)
              .select(*source.columns))
    staging = path.rstrip("/") + "__staging"
    overwrite_table(merge_rows(target, source, keys), staging, partition_by)
    staged = spark.read.schema(source.schema).parquet(staging).select(*source.columns)
    overwrite_partitions(staged, path, partition_by)
