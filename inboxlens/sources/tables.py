"""Reading the feeds and writing layer tables.

Feeds are Parquet datasets named ``<tables_dir>/<feed>.parquet``.  Layer
tables (bronze, silver, gold, star) are Parquet folders under a warehouse
root, ``<root>/<layer>/<table>``, optionally partitioned by a date column.
Writes are plain Spark writes: append, whole-table overwrite, or dynamic
overwrite of the partitions present in the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inboxlens.sources.schemas import FEEDS


def feed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared column list (pruned scans stay pruned)."""
    schema, _ = FEEDS[name]
    df = spark.read.parquet(feed_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Feeds:
    """Lazy handles on every feed of one tables folder."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.tables_dir, name)

    @cached_property
    def sends(self) -> DataFrame:
        return self._read("email_sends")

    @cached_property
    def interactions(self) -> DataFrame:
        return self._read("email_interactions")

    @cached_property
    def servers(self) -> DataFrame:
        return self._read("delivery_servers")

    @cached_property
    def forms(self) -> DataFrame:
        return self._read("form_submissions")

    @cached_property
    def subscribers(self) -> DataFrame:
        return self._read("subscribers")

    @cached_property
    def messages(self) -> DataFrame:
        return self._read("send_messages")

    @cached_property
    def router_feed(self) -> DataFrame:
        return self._read("router_feed")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def profile_account(self) -> DataFrame:
        return self._read("profile_account")

    @cached_property
    def landing_send(self) -> DataFrame:
        return self._read("landing_send")

    @cached_property
    def send_server(self) -> DataFrame:
        return self._read("send_server")

    @cached_property
    def campaign_links(self) -> DataFrame:
        return self._read("campaign_links")

    @cached_property
    def click_link(self) -> DataFrame:
        return self._read("click_link")


def stream_feed(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """One feed as a stream, whether its table is a single file or a folder of part files."""
    path = feed_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    # Spark streams folders only, so a single file is picked from its folder by name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    # Ids are random text, which Parquet's default codec leaves at full length.
    return df.write.mode(mode).option("compression", "zstd")


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows by column name; not idempotent, exactly like an insert."""
    writer = _writer(df, "append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a table whole."""
    writer = _writer(df, "overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions that occur in ``df``; others stay."""
    (_writer(df, "overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by)
       .parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
