"""Jobs that write tables: bronze load, daily silver upserts and the star schema.

Tables live under a warehouse root as ``<root>/<layer>/<table>`` Parquet
folders.  Silver tables are keyed state merged by id (``upsert_table``);
dimensions are replaced whole; daily fact snapshots replace
only the partition of their evaluation date.  Row counts come from the
written tables (Parquet footers), not from a second pass over the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from inboxlens.functions.columns import (
    date_lit, on_day, parse_list_text, parse_timestamp_text, through_day, ts_lit,
)
from inboxlens.operators.dedup import latest_per_key
from inboxlens.operators.merge import upsert_located, upsert_table
from inboxlens.plans.silver import (
    INTERACTION_FIELDS,
    campaign_rows, clean_forms, interaction_rows, latest_sends, latest_server_status, subscriber_rows, unique_interactions,
)
from inboxlens.plans.star import (
    STAR_SENDS,
    account_dimension, account_performance_fact, account_performance_fact_of, campaign_dimension, engagement_fact,
    engagement_fact_of, interaction_fact, resolved_interactions, server_dimension, server_health_fact, versions_with_activity,
)
from inboxlens.session import DEFAULT_AS_OF, DEFAULT_DAY, end_of_day, materialise, new_run_dir, prepare
from inboxlens.sources.schemas import BRONZE_TABLES
from inboxlens.sources.tables import (
    Feeds, append_table, overwrite_partitions, overwrite_table, path_exists, table_path,
)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small job report (one row per table) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


# ---------------------------------------------------------------- bronze

# CSV header names that differ from the bronze column names.
CSV_RENAMES = {"email_interactions": {"event_time": "interaction_time"}}


def has_broken_rows(spark: SparkSession, path: str) -> bool:
    """Whether any row of the CSV files goes over several lines.

    Its first line then opens a quoted text without closing it, so that it
    has an odd number of quotes.  Quotes within a text are doubled.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def csv_scan(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """CSV with a header, every column read as text (no inference).

    With ``multiline``, quoted texts may hold line breaks, and each file is
    read by one task; without, large files are split over tasks.  By default
    the lines are looked at first, which is itself split over tasks.
    """
    if multiline is None:
        multiline = has_broken_rows(spark, path)
    # With a NULL marker that no text holds, a quoted empty text stays apart from a missing one.
    return (spark.read.option("header", True).option("inferSchema", False).option("nullValue", "\u0000")
            .option("multiLine", multiline).option("escape", '"')
            .csv(path))


def align_schema(df: DataFrame, table: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Keep target columns (case-sensitive, after renames), cast to target types.

    Missing columns become typed NULLs, uncastable values NULL, and list
    text becomes an array of strings.
    """
    schema, _ = BRONZE_TABLES[table]
    renames = renames if renames is not None else CSV_RENAMES.get(table, {})
    present = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{present[field.name]}`")
        kind = field.dataType.typeName()
        if kind == "array":
            value = parse_list_text(src)
        elif kind == "timestamp":
            value = parse_timestamp_text(src)
        else:
            value = src.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def load_bronze(spark: SparkSession, csv_paths: dict[str, str], root: str) -> DataFrame:
    """Append each CSV feed into its bronze table, partitioned by event day.

    Returns one row per table with the rows loaded.  Appends are not
    idempotent: loading a file twice stores its rows twice.
    """
    prepare(spark)
    rows = []
    for table, path in csv_paths.items():
        _, day_col = BRONZE_TABLES[table]
        typed = align_schema(csv_scan(spark, path), table).withColumn("event_date", F.to_date(day_col))
        target = table_path(root, "bronze", table)
        before = _count(spark, target) if path_exists(spark, target) else 0
        append_table(typed, target, "event_date")
        rows.append((table, _count(spark, target) - before))
    return _report(spark, rows, "table_name string, rows_loaded bigint")


# ---------------------------------------------------------------- silver

SILVER_KEYS = {
    "campaign_base": ("send_id", "event_date"),
    "email_interactions_cleaned": ("interaction_id", "event_date"),
    "subscriber_base": ("subscriber_id", None),
    "form_submissions_cleaned": ("submission_id", "event_date"),
    "server_status_enriched": ("server_id", None),
}


def dated(df: DataFrame) -> DataFrame:
    """Adds the UTC event-day partition column."""
    return df.withColumn("event_date", F.to_date("event_time"))


def silver_sources(f: Feeds, day: dt.date, as_of: dt.datetime) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per silver table: the day's merge source and the day's NULL-key bronze rows."""
    sends_day = f.sends.filter(on_day("event_time", day))
    ints_day = f.interactions.filter(on_day("interaction_time", day))
    subs_upto = f.subscribers.filter(through_day("date_added", day))
    forms_day = f.forms.filter(on_day("event_time", day))
    servers_upto = f.servers.filter(F.col("event_time") <= ts_lit(end_of_day(day)))
    return {
        "campaign_base": (dated(campaign_rows(f.sends, as_of, day)),
                          sends_day.filter(F.col("send_id").isNull())),
        "email_interactions_cleaned": (dated(interaction_rows(f.interactions, as_of, day)),
                                       ints_day.filter(F.col("interaction_id").isNull())),
        "subscriber_base": (subscriber_rows(f.subscribers, day, as_of),
                            subs_upto.filter(F.col("subscriber_id").isNull())),
        "form_submissions_cleaned": (dated(clean_forms(f.forms, as_of, day)),
                                     forms_day.filter(F.col("submission_id").isNull())),
        "server_status_enriched": (latest_server_status(f.servers, end_of_day(day)),
                                   servers_upto.filter(F.col("server_id").isNull())),
    }


def replace_day(rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace one ``process_date`` of a table by ``rows``, also when there are none."""
    spark = rows.sparkSession
    rows = materialise(rows)
    if not rows.isEmpty():
        overwrite_partitions(rows, path, "process_date")
    elif path_exists(spark, path):
        table = spark.read.schema(rows.schema).parquet(path)
        if not table.filter(F.col("process_date") == day).isEmpty():
            overwrite_table(materialise(table.filter(F.col("process_date") != day)), path, "process_date")


def run_silver(spark: SparkSession, f: Feeds, root: str, day: dt.date, as_of: dt.datetime) -> DataFrame:
    """Daily silver job: upsert five tables in order, set NULL-key rows aside.

    Stops at the first failing table (the exception propagates).
    """
    prepare(spark)
    rows, set_aside = [], None
    for table, (source, rejects) in silver_sources(f, day, as_of).items():
        key, part = SILVER_KEYS[table]
        source = materialise(source)  # counted and merged from one computation
        source_rows = source.count()
        upsert_table(spark, source, table_path(root, "silver", table), [key], partition_by=part)
        rejected = rejects.select(F.lit(table).alias("table_name"),
                                  F.to_json(F.struct(*rejects.columns)).alias("record"),
                                  date_lit(day).alias("process_date"))
        set_aside = rejected if set_aside is None else set_aside.unionByName(rejected)
        rows.append((table, source_rows, rejects.count()))
    replace_day(set_aside, table_path(root, "silver", "rejects"), day)
    return _report(spark, rows, "table_name string, source_rows bigint, rejected_rows bigint")


def event_days(sends: DataFrame) -> list[dt.date]:
    """Every UTC day from the first to the last send event day."""
    lo, hi = sends.agg(F.min(F.to_date("event_time")), F.max(F.to_date("event_time"))).first()
    if lo is None:
        return []
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def backfill_campaigns(spark: SparkSession, sends: DataFrame, root: str, as_of: dt.datetime) -> DataFrame:
    """Merge every event day's campaign rows in ascending day order.

    Every day's rows are built in one pass over the sends and staged by
    event day together with a key index: for each (send_id, day) row, the
    previous and next day the same send_id appears on.  Each daily merge
    then reads one pruned day of staged rows and only the target partitions
    its keys move out of, so a day costs its own rows, never a scan of the
    whole table.  A day that would leave an older partition without rows
    goes through the general upsert, which rewrites the table.  A day
    without rows merges nothing and leaves the table as it is.
    """
    path = table_path(root, "silver", "campaign_base")
    staged_path = table_path(root, "staging", "campaign_days")
    daily = campaign_rows(sends, as_of).withColumn("event_date", F.to_date("event_time"))
    by_key = Window.partitionBy("send_id").orderBy("event_date")
    indexed = (daily.withColumn("prev_date", F.lag("event_date").over(by_key))
                    .withColumn("next_date", F.lead("event_date").over(by_key)))
    overwrite_table(indexed, staged_path, "event_date")
    staged = spark.read.schema(indexed.schema).parquet(staged_path)
    # Which older partitions each day moves keys out of: at most days x days pairs.
    moves: dict[dt.date, set] = {}
    for r in staged.select("event_date", "prev_date").distinct().collect():
        moves.setdefault(r[0], set())
        if r[1] is not None:
            moves[r[0]].add(r[1])
    # A partition empties on the day its last remaining key moves on.
    emptying = {r[0] for r in (staged.groupBy("event_date")
                                     .agg(F.max("next_date").alias("last_move"),
                                          F.count_if(F.col("next_date").isNull()).alias("staying"))
                                     .filter("staying = 0").select("last_move").collect())}
    for day in event_days(sends):
        if day not in moves:
            continue
        source = staged.filter(F.col("event_date") == date_lit(day)).select(*daily.columns)
        if day in emptying:
            upsert_table(spark, source, path, ["send_id"], partition_by="event_date")
        else:
            upsert_located(spark, source, path, ["send_id"], "event_date", sorted(moves[day]), [day])
    return spark.read.parquet(path) if moves else staged.select(*daily.columns)


def campaigns_before(sends: DataFrame, day: dt.date, as_of: dt.datetime) -> DataFrame:
    """The campaign table that daily merges of every day before ``day`` leave.

    Each key keeps its row from its greatest event day before ``day``.
    """
    start = dt.datetime(day.year, day.month, day.day)
    earlier = sends.filter(F.col("event_time") < ts_lit(start))
    per_day = campaign_rows(earlier, as_of, None)
    return latest_per_key(per_day.withColumn("event_date", F.to_date("event_time")),
                          ["send_id"], ["event_date"]).select(*per_day.columns, "event_date")


# ---------------------------------------------------------------- star

def write_snapshot(df: DataFrame, path: str, as_of: dt.datetime) -> DataFrame:
    """Write a daily snapshot into its evaluation-date partition only."""
    overwrite_partitions(df.withColumn("evaluation_date", date_lit(as_of)), path, "evaluation_date")
    spark = df.sparkSession
    return (spark.read.parquet(path).filter(F.col("evaluation_date") == date_lit(as_of))
            .drop("evaluation_date"))


def build_star(spark: SparkSession, f: Feeds, root: str, as_of: dt.datetime) -> DataFrame:
    """Write four dimensions and four facts; report rows per table.

    Sends and interactions are deduplicated and joined once, into staging
    tables that all others are built from.
    """
    prepare(spark)
    def path(name: str) -> str:
        return table_path(root, "star", name)

    def staged(name: str, df: DataFrame) -> DataFrame:
        overwrite_table(df, table_path(root, "staging", name))
        return spark.read.schema(df.schema).parquet(table_path(root, "staging", name))

    sends = staged("star_sends", latest_sends(f.sends, columns=STAR_SENDS))
    interactions = staged("star_interactions", resolved_interactions(
        unique_interactions(f.interactions, INTERACTION_FIELDS), sends, f.subscribers, as_of))
    whole = {
        "dim_subscriber": versions_with_activity(f.subscribers, interactions),
        "dim_campaign": campaign_dimension(sends, f.send_server, f.servers),
        "dim_server": server_dimension(f.servers, as_of),
        "dim_account": account_dimension(f.accounts, sends),
        "fact_campaign_interactions": interaction_fact(interactions),
    }
    rows = []
    for name, df in whole.items():
        overwrite_table(df, path(name))
        rows.append((name, _count(spark, path(name))))
    snapshots = {
        "fact_subscriber_engagement": engagement_fact_of(f.subscribers, interactions, as_of),
        "fact_server_health": server_health_fact(f.servers, as_of),
        "fact_account_performance": account_performance_fact_of(f, sends, interactions, as_of),
    }
    for name, df in snapshots.items():
        rows.append((name, write_snapshot(df, path(name), as_of).count()))
    return _report(spark, rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- queries

def silver_refresh_day(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily silver job into a fresh warehouse; rows merged and rejected per table."""
    prepare(spark)
    return run_silver(spark, Feeds(spark, tables_dir), new_run_dir(spark, "silver_refresh_day"),
                      day, as_of)


def silver_backfill(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily campaign merges over every event day, in order, from an empty table."""
    prepare(spark)
    out = backfill_campaigns(spark, Feeds(spark, tables_dir).sends,
                             new_run_dir(spark, "silver_backfill"), as_of)
    return out.select("send_id", "account_id", "subject", "event_time", "ingestion_time",
                      "data_quality_score")


def upsert_campaign_base(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge one day's campaign rows into the table built from the days before it.

    The merge runs twice to show that a rerun changes nothing.
    """
    prepare(spark)
    sends = Feeds(spark, tables_dir).sends
    path = table_path(new_run_dir(spark, "upsert_campaign_base"), "silver", "campaign_base")
    overwrite_table(campaigns_before(sends, day, as_of), path, "event_date")
    source = campaign_rows(sends, as_of, day).withColumn("event_date", F.to_date("event_time"))
    upsert_table(spark, source, path, ["send_id"], partition_by="event_date")
    out = upsert_table(spark, source, path, ["send_id"], partition_by="event_date")
    return out.select("send_id", "account_id", "subject", "event_time", "ingestion_time",
                      "data_quality_score")


def star_schema_build(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the reporting star into a fresh warehouse and report rows per table."""
    prepare(spark)
    return build_star(spark, Feeds(spark, tables_dir), new_run_dir(spark, "star_schema_build"), as_of)


def _snapshot_query(spark: SparkSession, name: str, df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return write_snapshot(df, table_path(new_run_dir(spark, name), "star", name), as_of)


def fact_subscriber_engagement(spark: SparkSession, tables_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily engagement snapshot written into its evaluation-date partition."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return _snapshot_query(spark, "fact_subscriber_engagement",
                           engagement_fact(f.subscribers, f.interactions, as_of), as_of)


def fact_server_health(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily server health snapshot written into its evaluation-date partition."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return _snapshot_query(spark, "fact_server_health", server_health_fact(f.servers, as_of), as_of)


def fact_account_performance(spark: SparkSession, tables_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily account performance snapshot written into its evaluation-date partition."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    return _snapshot_query(spark, "fact_account_performance", account_performance_fact(f, as_of), as_of)
