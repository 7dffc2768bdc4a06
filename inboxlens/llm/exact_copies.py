"""Exact copies of documents, found by a stateful stream.

Every document enters a stream as a compact record: digest of its text, id,
and the file it lies in.  The stream's state, kept on disk by RocksDB and
never expired, holds one entry per digest: the row that stays (largest id),
its file and the number of rows seen.  A digest seen more than once is a hit;
the full bytes of hits are then compared, so two texts that only share a
digest are not taken for copies.

Given the same ``state_dir`` again, a later run adds its documents to the
state and so judges them against all earlier ones.  Texts of earlier runs are
not at hand then; against those the digest alone decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import ascii_lower, read_documents
from inboxlens.session import new_run_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """State stores on disk, which take no space before they need it: there is one per shuffle partition."""
    state = "spark.sql.streaming.stateStore"
    wanted = {f"{state}.providerClass": ROCKSDB, f"{state}.rocksdb.allowFAllocate": "false"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _registry(spark: SparkSession, new: DataFrame, root: str) -> DataFrame:
    """Stream the not yet seen records under ``root`` into its keyed state and read the state back."""
    state_dir = f"{root}/state"
    seen = (spark.readStream.schema(new.schema).option("recursiveFileLookup", True).parquet(f"{root}/intake")
            .groupBy("digest")
            .agg(F.max(F.struct("id", "file")).alias("last"), F.count(F.lit(1)).alias("n")))
    with _disk_state(spark):
        query = (seen.writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", state_dir).trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(state_dir)
    return state.select("key.digest", F.col("value.max.id").alias("keep_id"),
                        F.col("value.max.file").alias("keep_file"),
                        F.col("value.count").alias("group_size"))


def exact_copies(docs: DataFrame, state_dir: str | None = None,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are equal when identical after lower-casing A to Z; NULL counts as empty,
    and all empty texts are equal.  Returns ``doc_id, keep_id, group_size,
    kept, text_sha256, keep_file``.  Repeated rows are copies of each other,
    so each of them is ``kept`` if their id is the largest of the group; a
    NULL id is smaller than any other.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "exact-copies")
    root = state_dir or work
    intake = f"{root}/intake/{work.rsplit('/', 1)[1]}"
    docs = docs.select(F.col("doc_id").alias("id"), ascii_lower(F.col("text")).alias("body"))
    (docs.select("id", digest(F.col("body")).cast("string").alias("digest"),
                 sha256(F.col("body")).alias("sha"), F.input_file_name().alias("file"))
     .write.parquet(intake))
    rows = spark.read.parquet(intake)
    _registry(spark, rows, root).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    # Full bytes of hits: the texts of one digest are all equal if the least equals the greatest.
    hits = rows.join(groups.filter("group_size > 1"), "digest", "left_semi").select("id").distinct()
    texts = docs.join(hits, docs["id"].eqNullSafe(hits["id"]), "left_semi")
    texts = texts.select("id", "body", digest(F.col("body")).cast("string").alias("digest"))
    (texts.groupBy("digest").agg(F.min("body").alias("least"), F.max("body").alias("greatest"))
     .filter("least != greatest").select("digest").write.parquet(f"{work}/differing"))
    differing = spark.read.parquet(f"{work}/differing")
    out = ["id", "keep_id", "group_size", "sha", "keep_file"]
    found = rows.join(groups, "digest")
    if not differing.isEmpty():
        apart = rows.join(differing, "digest", "left_semi")
        by_text = apart.groupBy("sha").agg(F.max(F.struct("id", "file")).alias("last"),
                                           F.count(F.lit(1)).alias("group_size"))
        apart = apart.join(by_text, "sha").withColumns(
            {"keep_id": F.col("last.id"), "keep_file": F.col("last.file")})
        found = found.join(differing, "digest", "left_anti").select(*out).unionByName(apart.select(*out))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("group_size").cast("long"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("sha").alias("text_sha256"), "keep_file")


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents of a tables folder."""
    return exact_copies(read_documents(spark, tables_dir))
