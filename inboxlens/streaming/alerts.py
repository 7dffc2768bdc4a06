"""One alert per campaign as soon as enough spam reports have come in.

Each campaign's state holds its earliest reports, no more than it takes to
raise the alert, so it stays small however many reports come in.  A report
that comes late may move the alert to an earlier time.  The alert table keeps
one row per campaign, the earliest time winning, so that neither the order of
rows nor a batch that is run again changes it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from inboxlens.streaming.sends import start_merge

REPORTS = 5

# State with its own processor is kept by RocksDB, on local disk rather than on the heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What the alerts amount to once everything has been read, over tables email_interactions and email_sends.
SPAM_ALERTS_SQL = """
WITH reports AS (
    SELECT send_id, interaction_id, min(interaction_time) AS reported
    FROM email_interactions
    WHERE interaction_type = 'spam' AND send_id IS NOT NULL AND interaction_id IS NOT NULL AND interaction_time IS NOT NULL
    GROUP BY send_id, interaction_id
), alerts AS (
    SELECT send_id, reported AS alert_time FROM reports
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY reported) = 5
), sends AS (
    SELECT send_id, account_id FROM email_sends WHERE send_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY ingestion_time DESC NULLS LAST, account_id DESC NULLS LAST) = 1
)
SELECT send_id, account_id, timezone('UTC', alert_time) AS alert_time FROM alerts LEFT JOIN sends USING (send_id)
"""


def keep_earliest(held: dict[str, int], reports: Iterator[tuple[str, int]], count: int) -> dict[str, int]:
    """The ``count`` earliest reports by id, each at the least time it was seen with."""
    for report, time in reports:
        if time < held.get(report, time + 1):
            held[report] = time
            if len(held) > count:
                del held[max(held, key=lambda r: (held[r], r))]
    return held


class Alerts(StatefulProcessor):
    """Gives a campaign's alert time whenever it is new or has moved."""

    def __init__(self, count: int):
        self.count = count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.earliest = handle.getValueState("earliest", "reports array<string>, times array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        before = dict(zip(*(self.earliest.get() or ((), ()))))
        held = keep_earliest(dict(before), ((r.interaction_id, r.reported) for r in rows), self.count)
        if held != before:
            self.earliest.update((list(held), list(held.values())))
            alert = max(held.values())
            if len(held) == self.count and (len(before) < self.count or alert != max(before.values())):
                yield Row(send_id=key[0], alert=alert)

    def close(self) -> None:
        pass


def raise_alerts(count: int) -> StatefulProcessor:
    """The stateful step of the stream: rows of a campaign in, its alert out.

    It works on rows.  Most campaigns have a report or two, and a pandas table
    for each of them would cost far more than the reports in it.
    """
    return Alerts(count)


def spam_alerts(interactions: DataFrame, count: int = REPORTS) -> DataFrame:
    """The stream of alerts: send_id and the time of its ``count``-th spam report, again when it moves."""
    reports = (interactions.filter((F.col("interaction_type") == "spam") & F.col("send_id").isNotNull()
                                   & F.col("interaction_id").isNotNull() & F.col("interaction_time").isNotNull())
               .select("send_id", "interaction_id", F.unix_micros("interaction_time").alias("reported")))
    moved = reports.groupBy("send_id").transformWithState(raise_alerts(count), "send_id string, alert long", "Update", "None")
    return moved.select("send_id", F.timestamp_micros("alert").alias("alert_time"))


def start_spam_alerts(interactions: DataFrame, path: str, checkpoint: str, count: int = REPORTS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the alert table at ``path``: one row per campaign with at least ``count`` spam reports."""
    conf = interactions.sparkSession.conf
    store = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return start_merge(spam_alerts(interactions, count), path, checkpoint, ["send_id"], order=["alert_time"],
                           keep_latest=False, trigger=trigger, output_mode="update")
    finally:
        conf.set(STATE_STORE, store)
