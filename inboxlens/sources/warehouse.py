"""The warehouse as named tables: databases ``bronze``, ``silver`` and ``gold``.

``create_tables`` makes fifteen catalog tables with declared column types;
jobs then read and replace them by name and never need to know a folder.
Tables with an event time are partitioned by its UTC day (``event_date``).

The data lies under a root folder, apart from the catalog.  A session whose
catalog starts empty gets its tables back by creating them over the same root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inboxlens.sources.schemas import (
    BRONZE_FORMS, BRONZE_INTERACTIONS, BRONZE_SENDS, BRONZE_SERVERS, BRONZE_SUBSCRIBERS, B, D, I, L, S, TS, _schema,
)
from inboxlens.sources.tables import path_exists, table_path

DAY = "event_date"

# Layer -> table -> (columns, time column whose day partitions the table).
LAYERS: dict[str, dict[str, tuple[StructType, str | None]]] = {
    "bronze": {
        "email_send_stream": (BRONZE_SENDS, "event_time"),
        "email_interactions": (BRONZE_INTERACTIONS, "interaction_time"),
        "email_delivery_servers": (BRONZE_SERVERS, "event_time"),
        "form_submissions": (BRONZE_FORMS, "event_time"),
        "subscribers": (BRONZE_SUBSCRIBERS, "date_added"),
    },
    "silver": {
        "campaign_base": (_schema(
            ("send_id", S), ("account_id", S), ("sender_email", S), ("subject", S), ("server_id", S),
            ("server_ip", S), ("status", S), ("event_time", TS), ("ingestion_time", TS),
            ("dq_check_valid_send_id", B), ("dq_check_valid_account_id", B), ("dq_check_valid_recipient_count", B),
            ("dq_check_positive_message_size", B), ("dq_check_valid_event_time", B), ("data_quality_score", I),
        ), "event_time"),
        "email_interactions_cleaned": (_schema(
            ("interaction_id", S), ("send_id", S), ("recipient_email", S), ("interaction_type", S),
            ("event_time", TS), ("response_delay_sec", I), ("details", S), ("ingestion_time", TS),
            ("dq_check_valid_interaction_id", B), ("dq_check_valid_send_id", B),
            ("dq_check_valid_interaction_type", B), ("dq_check_valid_interaction_time", B), ("data_quality_score", I),
        ), "event_time"),
        "subscriber_base": (_schema(
            ("subscriber_id", S), ("account_id", S), ("email", S), ("subscription_status", S),
            ("total_interactions", I), ("last_event_type", S), ("first_event_time", TS), ("last_event_time", TS),
            ("ingestion_time", TS),
        ), None),
        "form_submissions_cleaned": (_schema(
            ("submission_id", S), ("landing_id", S), ("visitor_ip", S), ("utm_source", S), ("utm_medium", S),
            ("utm_campaign", S), ("time_to_submit_sec", I), ("name", S), ("email", S), ("company", S),
            ("event_time", TS), ("ingestion_time", TS),
        ), "event_time"),
        "server_status_enriched": (_schema(
            ("server_id", S), ("ip_address", S), ("profile_id", S), ("current_score", D), ("status", S),
            ("blacklist_status", S), ("risk_level", S), ("blacklist_count", I), ("event_time", TS),
            ("ingestion_time", TS),
        ), None),
    },
    "gold": {
        "campaign_content_insights": (_schema(
            ("send_id", S), ("account_id", S), ("subject", S), ("subject_length", I), ("body_length", I),
            ("template_name", S), ("element_count", I), ("has_cta_button", B), ("is_text_only", B),
            ("total_interactions", L), ("open_rate", D), ("click_rate", D), ("content_style", S),
            ("recommendation", S), ("evaluation_time", TS),
        ), None),
        "subscriber_engagement_score": (_schema(
            ("subscriber_id", S), ("account_id", S), ("total_interactions", L), ("open_rate", D), ("click_rate", D),
            ("spam_rate", D), ("unsubscribe_rate", D), ("avg_response_delay_sec", D), ("days_since_last_event", I),
            ("engagement_score", D), ("evaluation_time", TS),
        ), None),
        "subscriber_churn_risk_prediction": (_schema(
            ("subscriber_id", S), ("account_id", S), ("churn_risk_score", D), ("churn_risk_level", S),
            ("days_since_last_event", I), ("total_interactions", L), ("unsubscribe_rate", D), ("spam_rate", D),
            ("evaluation_time", TS),
        ), None),
        "server_profile_recommendation": (_schema(
            ("server_id", S), ("ip_address", S), ("current_score", D), ("status", S), ("blacklist_count", I),
            ("recommended_action", S), ("recommendation_reason", S), ("evaluation_time", TS),
        ), None),
        "account_score_summary": (_schema(
            ("account_id", S), ("total_campaigns_sent", L), ("total_interactions", L), ("open_rate", D),
            ("spam_rate", D), ("total_form_submissions", L), ("landing_conversion_rate", D), ("avg_server_score", D),
            ("account_health", S), ("improvement_suggestion", S), ("evaluation_time", TS),
        ), None),
    },
}


def published_columns(layer: str, name: str) -> list[str]:
    """A table's columns for readers; the others are marks and links that silver keeps for later steps."""
    schema, _ = LAYERS[layer][name]
    kept = ("dq_check_", "data_quality_score", "profile_id") if layer == "silver" else ()
    return [c for c in schema.names if not c.startswith(kept)]


def table_name(layer: str, name: str, prefix: str = "") -> str:
    """Full name of a table; ``prefix`` tells several warehouses in one catalog apart."""
    return f"`{prefix}{layer}`.`{name}`"


def create_tables(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Create the databases and tables that do not exist yet; returns all table names.

    A table that exists keeps its place and its rows.
    """
    names = []
    for layer, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}`")
        for name, (schema, day) in tables.items():
            full = table_name(layer, name, prefix)
            names.append(full)
            if spark.catalog.tableExists(full):
                continue
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            place = table_path(root, layer, name).replace("'", "\\'")
            by_day = f"PARTITIONED BY ({DAY})" if day else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}{f', {DAY} date' if day else ''}) "
                      f"USING parquet {by_day} LOCATION '{place}'")
            if day and path_exists(spark, table_path(root, layer, name)):
                spark.sql(f"MSCK REPAIR TABLE {full}")  # days that an earlier session wrote
    return names


def read_table(spark: SparkSession, layer: str, name: str, prefix: str = "") -> DataFrame:
    return spark.table(table_name(layer, name, prefix))


def _insert(rows: DataFrame, layer: str, name: str, prefix: str, overwrite: bool) -> None:
    schema, day = LAYERS[layer][name]
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if day:
        out = out.withColumn(DAY, F.to_date(day)).hint("rebalance", F.col(DAY))
    out.write.insertInto(table_name(layer, name, prefix), overwrite=overwrite)


def append_rows(rows: DataFrame, layer: str, name: str, prefix: str = "") -> None:
    """Add rows to a table; columns go by name and take the declared types."""
    _insert(rows, layer, name, prefix, overwrite=False)


def replace_table(rows: DataFrame, layer: str, name: str, prefix: str = "") -> None:
    """Replace the rows of a table, as one statement; columns go by name and take the declared types.

    Rows of one day are brought together first, so that a day has few files;
    adaptive execution splits days that are large.
    """
    _insert(rows, layer, name, prefix, overwrite=True)


def describe_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Every published column as the catalog has it, with the number of rows that fill it.

    The table is the result of one aggregate per table and has a row per column.
    """
    out = []
    for layer, tables in LAYERS.items():
        for name in tables:
            table = read_table(spark, layer, name, prefix)
            published = published_columns(layer, name)
            columns = [c for c in table.columns if c in published]
            filled = table.agg(*[F.count(c) for c in columns]).first()
            out += [(layer, name, c, place, table.schema[c].dataType.simpleString(), filled[place - 1])
                    for place, c in enumerate(columns, 1)]
    return spark.createDataFrame(out, "layer string, table_name string, column_name string, position int, "
                                      "data_type string, filled_rows long")


def drop_tables(spark: SparkSession, prefix: str) -> None:
    """Take a prefixed warehouse out of the catalog; the data under its root stays."""
    for layer, tables in LAYERS.items():
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table_name(layer, name, prefix)}")
        spark.sql(f"DROP DATABASE IF EXISTS `{prefix}{layer}`")
