"""Data-quality scoring and send validation.

A rule is a name, a boolean column and a penalty.  Scoring adds one nullable
``dq_check_<name>`` flag per rule and a ``data_quality_score`` that starts
at 100 and loses the penalty of every rule that is false or NULL (no floor).
Validation is stricter: a row passes only when every test is true, and the
names of failed or unknown tests are listed, sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.columns import is_email, within_skew


@dataclass(frozen=True)
class Rule:
    name: str
    test: Column
    penalty: int = 0


def send_rules() -> list[Rule]:
    """Quality rules of silver campaigns, in scoring order."""
    return [
        Rule("valid_send_id", F.col("send_id").isNotNull(), 20),
        Rule("valid_account_id", F.col("account_id").isNotNull(), 20),
        Rule("valid_recipient_count", F.col("recipient_count") > 0, 15),
        Rule("positive_message_size", F.col("message_size_kb") > 0, 15),
        Rule("valid_event_time", F.col("event_time").isNotNull(), 10),
    ]


def interaction_rules() -> list[Rule]:
    """Quality rules of silver interactions, in scoring order."""
    return [
        Rule("valid_interaction_id", F.col("interaction_id").isNotNull(), 20),
        Rule("valid_send_id", F.col("send_id").isNotNull(), 20),
        Rule("valid_interaction_type", F.col("interaction_type").isNotNull(), 20),
        Rule("valid_interaction_time", F.col("interaction_time").isNotNull(), 15),
    ]


def quality_columns(rules: Sequence[Rule]) -> dict[str, Column]:
    """The flag columns and the score, ready for ``withColumns``/``select``."""
    out: dict[str, Column] = {f"dq_check_{r.name}": r.test for r in rules}
    penalty = None
    for r in rules:
        p = F.when(F.coalesce(r.test, F.lit(False)), F.lit(0)).otherwise(F.lit(r.penalty))
        penalty = p if penalty is None else penalty + p
    out["data_quality_score"] = (F.lit(100) - penalty).cast("int")
    return out


def send_validation_rules() -> list[Rule]:
    """The seven tests a send must pass to land in bronze from the stream."""
    return [
        Rule("valid_send_id", F.col("send_id").isNotNull()),
        Rule("valid_account_id", F.col("account_id").isNotNull()),
        Rule("valid_sender_email", is_email("sender_email")),
        Rule("valid_reply_to_email", is_email("reply_to_email")),
        Rule("valid_recipient_count", F.col("recipient_count").between(1, 100000)),
        Rule("valid_message_size", F.col("message_size_kb").between(1, 10240)),
        Rule("valid_event_skew", within_skew("event_time", "ingestion_time", 48)),
    ]


ERROR_FLAG = "ROW_FAILED_VALIDATION"


def validate_sends(df: DataFrame) -> DataFrame:
    """Adds ``is_valid``, ``failed_rules`` (sorted) and ``error_flag``."""
    rules = send_validation_rules()
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.coalesce(r.test, F.lit(False)), F.lit(r.name)) for r in rules
    ])))
    return (df.withColumn("failed_rules", failed)
              .withColumn("is_valid", F.size("failed_rules") == 0)
              .withColumn("error_flag",
                          F.when(~F.col("is_valid"), F.lit(ERROR_FLAG)).cast("string")))
