"""Send-stream messages: decode, encode, route, and where they come from.

A message is one JSON object with the ten send fields.  Producers may send
numbers as JSON numbers or as strings, so every field is read as text and
cast afterwards: counts become int only for integer literals, times only for
``YYYY-MM-DD[T ]HH:MM:SS[.f]`` text.  Malformed JSON decodes to all NULLs.

Message frames carry their position (``partition_no``, ``msg_offset``),
``broker_time`` and ``payload``.  ``kafka_frames`` maps a Kafka source to
that shape; offline the frames are read from Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxlens.functions.columns import parse_int_text, parse_timestamp_text
from inboxlens.sources.schemas import SEND_FIELDS, SEND_MESSAGES

SEND_TOPIC = "email_send_stream"

_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in SEND_FIELDS])
_INT_FIELDS = {"recipient_count", "message_size_kb"}
_TS_FIELDS = {"event_time", "ingestion_time"}


def decode_sends(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds the ten typed send fields decoded from the JSON payload."""
    parsed = F.from_json(F.col(payload), _TEXT_SCHEMA)
    cols = {}
    for name in SEND_FIELDS:
        raw = parsed.getField(name)
        if name in _INT_FIELDS:
            cols[name] = parse_int_text(raw)
        elif name in _TS_FIELDS:
            cols[name] = parse_timestamp_text(raw)
        else:
            cols[name] = raw
    return frames.withColumns(cols)


def encode_sends(sends: DataFrame, topic: str = SEND_TOPIC) -> DataFrame:
    """One message per send row: every non-NULL value a JSON string, NULL as null."""
    values = []
    for name in SEND_FIELDS:
        c = F.col(name)
        dtype = sends.schema[name].dataType
        if isinstance(dtype, T.TimestampType):
            text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        else:
            text = c.cast("string")
        values.append(text.alias(name))
    payload = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return sends.select(F.lit(topic).alias("topic_name"),
                        F.lit(None).cast("string").alias("msg_key"),
                        payload.alias("payload"))


# Router topics in the order their ids are tried.
ROUTES = (("event_id", "sales-events"), ("update_id", "inventory-updates"),
          ("metric_id", "equipment-metrics"))


def route_rows(feed: DataFrame, routes: tuple[tuple[str, str], ...] = ROUTES,
               id_col: str = "row_id") -> DataFrame:
    """Topic per row from the first non-empty id; rows without one are dropped."""
    topic = None
    for column, name in routes:
        usable = F.col(column).isNotNull() & (F.col(column) != F.lit(""))
        topic = F.when(usable, F.lit(name)) if topic is None else topic.when(usable, F.lit(name))
    fields = [c for c in feed.columns if c != id_col]
    payload = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields]))
    return (feed.select(F.col(id_col), topic.alias("topic_name"), payload.alias("payload"))
                .filter(F.col("topic_name").isNotNull()))


def kafka_frames(kafka: DataFrame) -> DataFrame:
    """Kafka source rows in the frame shape used here."""
    return kafka.select(
        F.col("offset").alias("msg_offset"),
        F.col("topic").alias("topic_name"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def message_source(spark: SparkSession, path: str, file_name: str | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Message frames as a stream.

    ``fmt="kafka"`` subscribes with ``options`` (servers, topic, offsets);
    otherwise frames are read from files under ``path`` (optionally only
    those named ``file_name``).
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return kafka_frames(reader.load())
    reader = spark.readStream.schema(SEND_MESSAGES).format(fmt)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def write_messages(messages: DataFrame, path: str, fmt: str = "json",
                   options: dict[str, str] | None = None) -> None:
    """Publish messages: to Kafka (``topic`` from ``topic_name``) or to files by topic."""
    if fmt == "kafka":
        writer = messages.select(F.col("topic_name").alias("topic"),
                                 F.col("payload").alias("value")).write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.write.mode("append").partitionBy("topic_name").format(fmt).save(path)
