"""Fixed schemas of the bronze feeds and of the silver and gold tables.

Schemas are declared, never inferred: CSV is read as text and cast to these
types, and the send stream decodes into ``BRONZE_SENDS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEND_FIELDS = (
    "send_id", "account_id", "sender_email", "reply_to_email", "recipient_count",
    "message_size_kb", "message_subject", "message_body", "event_time", "ingestion_time",
)

BRONZE_SENDS = _schema(
    ("send_id", S), ("account_id", S), ("sender_email", S), ("reply_to_email", S),
    ("recipient_count", I), ("message_size_kb", I), ("message_subject", S),
    ("message_body", S), ("event_time", TS), ("ingestion_time", TS),
)

BRONZE_INTERACTIONS = _schema(
    ("interaction_id", S), ("send_id", S), ("recipient_email", S), ("interaction_type", S),
    ("interaction_time", TS), ("details", S), ("ingestion_time", TS),
)

# Bronze keeps the blacklist as an array; the raw feed carries list text.
BRONZE_SERVERS = _schema(
    ("server_id", S), ("ip_address", S), ("profile_id", S), ("current_score", D),
    ("blacklist_status", T.ArrayType(S)), ("status", S), ("event_time", TS),
    ("ingestion_time", TS),
)

RAW_SERVERS = _schema(
    ("server_id", S), ("ip_address", S), ("profile_id", S), ("current_score", D),
    ("blacklist_status", S), ("status", S), ("event_time", TS), ("ingestion_time", TS),
)

BRONZE_FORMS = _schema(
    ("submission_id", S), ("landing_id", S), ("event_time", TS), ("visitor_ip", S),
    ("utm_source", S), ("utm_medium", S), ("utm_campaign", S), ("time_to_submit_sec", I),
    ("form_data", S), ("ingestion_time", TS),
)

BRONZE_SUBSCRIBERS = _schema(
    ("subscriber_id", S), ("account_id", S), ("email", S), ("subscription_status", S),
    ("date_added", TS),
)

SEND_MESSAGES = _schema(
    ("msg_offset", L), ("topic_name", S), ("partition_no", I), ("broker_time", TS),
    ("msg_key", S), ("payload", S),
)

ROUTER_FEED = _schema(
    ("row_id", L), ("event_id", S), ("update_id", S), ("metric_id", S), ("amount_cents", S),
    ("quantity", S), ("reading", S), ("recorded_at", S),
)

ACCOUNTS = _schema(
    ("account_id", S), ("account_name", S), ("industry", S), ("region", S), ("created_at", TS),
)

PROFILE_ACCOUNT = _schema(("profile_id", S), ("account_id", S))
LANDING_SEND = _schema(("landing_id", S), ("send_id", S))
SEND_SERVER = _schema(("send_id", S), ("server_id", S))
CAMPAIGN_LINKS = _schema(("send_id", S), ("position", I), ("link_id", S), ("link_url", S))
CLICK_LINK = _schema(("interaction_id", S), ("link_id", S))

# Feed name -> (schema as stored in the feed files, day-partition column).
FEEDS = {
    "email_sends": (BRONZE_SENDS, "event_time"),
    "email_interactions": (BRONZE_INTERACTIONS, "interaction_time"),
    "delivery_servers": (RAW_SERVERS, "event_time"),
    "form_submissions": (BRONZE_FORMS, "event_time"),
    "subscribers": (BRONZE_SUBSCRIBERS, "date_added"),
    "send_messages": (SEND_MESSAGES, None),
    "router_feed": (ROUTER_FEED, None),
    "accounts": (ACCOUNTS, None),
    "profile_account": (PROFILE_ACCOUNT, None),
    "landing_send": (LANDING_SEND, None),
    "send_server": (SEND_SERVER, None),
    "campaign_links": (CAMPAIGN_LINKS, None),
    "click_link": (CLICK_LINK, None),
}

# Bronze tables written by the CSV loader: name -> (schema, day column).
BRONZE_TABLES = {
    "email_sends": (BRONZE_SENDS, "event_time"),
    "email_interactions": (BRONZE_INTERACTIONS, "interaction_time"),
    "delivery_servers": (BRONZE_SERVERS, "event_time"),
    "form_submissions": (BRONZE_FORMS, "event_time"),
    "subscribers": (BRONZE_SUBSCRIBERS, "date_added"),
}
