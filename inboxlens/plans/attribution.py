"""Which campaign earned a form submission: the person's last click before it.

A submission looks back 168 hours.  Clicks of its own day are found by a window
over one person's day; of each earlier day only the person's last click counts,
so those days are looked up by equality.  No click is paired with a submission
that another click may win, and a busy address is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.functions.columns import normalise_address, whole_seconds_between
from inboxlens.plans.silver import INTERACTION_FIELDS, clean_forms, latest_sends, unique_interactions
from inboxlens.session import DEFAULT_AS_OF, prepare
from inboxlens.sources.tables import Feeds

LOOK_BACK_DAYS = 7


def last_clicks(forms: DataFrame, interactions: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Per submission: the same person's latest click in the ``days`` times 24 hours up to it.

    ``forms`` has one row per submission_id, with email and event_time;
    ``interactions`` one per interaction_id.  Columns of the click are NULL
    where none qualifies.  Clicks at the same time: the greatest
    interaction_id wins.
    """
    posts = forms.select("submission_id", normalise_address("email").alias("person"), F.col("event_time").alias("posted"))
    clicks = (interactions.filter((F.col("interaction_type") == "click") & F.col("send_id").isNotNull()
                                  & F.col("interaction_time").isNotNull())
              .select(normalise_address("recipient_email").alias("person"), F.to_date("interaction_time").alias("day"),
                      F.struct("interaction_time", "interaction_id", "send_id").alias("click"))
              .filter(F.col("person").isNotNull()))
    placed = posts.filter(F.col("person").isNotNull() & F.col("posted").isNotNull()).withColumn("day", F.to_date("posted"))

    # The person's own day, in order of time; a click at the time of the submission comes before it.
    marks = clicks.withColumn("at", F.col("click.interaction_time")).unionByName(
        placed.withColumn("at", F.col("posted")), allowMissingColumns=True)
    so_far = (Window.partitionBy("person", "day").orderBy("at", F.col("submission_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (marks.withColumn("click", F.max("click").over(so_far)).filter(F.col("submission_id").isNotNull())
                .select("submission_id", "posted", "click"))

    # Earlier days: only the last click of each can be the latest one.
    last_of_day = clicks.groupBy("person", "day").agg(F.max("click").alias("click"))
    earlier = (placed.withColumn("day", F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1))))
               .join(last_of_day, ["person", "day"])
               .filter(F.col("click.interaction_time") >= F.col("posted") - F.make_dt_interval(F.lit(days)))
               .select("submission_id", "posted", "click"))
    unplaced = posts.filter(F.col("person").isNull() | F.col("posted").isNull()).select(
        "submission_id", "posted", F.lit(None).cast(same_day.schema["click"].dataType).alias("click"))
    return (same_day.unionByName(earlier).unionByName(unplaced).groupBy("submission_id")
            .agg(F.max("posted").alias("posted"), F.max("click").alias("click"))
            .select("submission_id", "click.interaction_id", "click.send_id",
                    whole_seconds_between("click.interaction_time", "posted").alias("click_to_form_sec")))


def last_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each form submission with the campaign that the same person last clicked in the week before."""
    prepare(spark)
    f = Feeds(spark, tables_dir)
    credited = last_clicks(clean_forms(f.forms, DEFAULT_AS_OF), unique_interactions(f.interactions, INTERACTION_FIELDS))
    return credited.join(latest_sends(f.sends, columns=["account_id"]), "send_id", "left").select(
        "submission_id", "interaction_id", "send_id", "account_id", "click_to_form_sec")
