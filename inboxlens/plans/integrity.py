"""Links between feeds that point to nothing.

Every relation is checked by one grouping: the values of its child column and
of its parent column are counted together, so that no join is needed and
repeated parent rows change nothing.  Each feed is scanned once, however many
relations it takes part in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.session import prepare
from inboxlens.sources.tables import feed_path

# Child table, child column, parent table, parent column.
RELATIONS = [
    ("email_sends", "account_id", "accounts", "account_id"),
    ("subscribers", "account_id", "accounts", "account_id"),
    ("profile_account", "account_id", "accounts", "account_id"),
    ("delivery_servers", "profile_id", "profile_account", "profile_id"),
    ("email_interactions", "send_id", "email_sends", "send_id"),
    ("email_interactions", "recipient_email", "subscribers", "email"),
    ("send_server", "send_id", "email_sends", "send_id"),
    ("send_server", "server_id", "delivery_servers", "server_id"),
    ("landing_send", "send_id", "email_sends", "send_id"),
    ("campaign_links", "send_id", "email_sends", "send_id"),
    ("form_submissions", "landing_id", "landing_send", "landing_id"),
    ("click_link", "interaction_id", "email_interactions", "interaction_id"),
    ("click_link", "link_id", "campaign_links", "link_id"),
]


def linked_values(table: DataFrame, name: str) -> DataFrame:
    """One row per row of a feed and relation: relation, value, and whether it stands on the child's side."""
    marks = [F.struct(F.lit(number).alias("relation"), F.col(column).alias("value"), F.lit(child).alias("child"))
             for number, (child_table, child_column, parent_table, parent_column) in enumerate(RELATIONS)
             for owner, column, child in ((child_table, child_column, True), (parent_table, parent_column, False))
             if owner == name]
    return table.select(F.inline(F.array(*marks)))


def integrity(values: DataFrame) -> DataFrame:
    """Per relation: all, NULL, matched and orphaned child rows, and distinct orphaned values."""
    per_value = values.groupBy("relation", "value").agg(
        F.count_if("child").alias("rows"), F.max(~F.col("child")).alias("known"))
    missing = F.col("value").isNull()
    orphan = ~missing & ~F.col("known")
    counts = per_value.groupBy("relation").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(missing, F.col("rows"))).alias("null_rows"),
        F.sum(F.when(~missing & F.col("known"), F.col("rows"))).alias("matched_rows"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"))
    names = values.sparkSession.createDataFrame(
        [(n, *relation[:3]) for n, relation in enumerate(RELATIONS)],
        "relation int, child_table string, child_column string, parent_table string")
    measures = ["row_count", "null_rows", "matched_rows", "orphan_rows", "orphan_values"]
    return names.join(counts, "relation", "left").select(
        "child_table", "child_column", "parent_table", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])


def reference_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every link between feeds, how many rows point to nothing."""
    prepare(spark)
    feeds = sorted({r[0] for r in RELATIONS} | {r[2] for r in RELATIONS})
    return integrity(reduce(DataFrame.unionByName, [
        linked_values(spark.read.parquet(feed_path(tables_dir, name)), name) for name in feeds]))
