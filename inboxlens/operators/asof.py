"""As-of lookup: for each event, the latest reference row at or before it.

Events and reference rows of one key and day are put in order of time, and the
latest reference row so far is carried along.  An event without one on its own
day takes the last row of the latest earlier day, found in a summary with one
row per key and day.  The work grows with events plus reference rows, never
with their product, and a busy key is spread over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(events: DataFrame, event_key: str, event_time: str, reference: DataFrame, ref_key: str,
                ref_time: str, ref_order: Sequence[str], attach: dict[str, str]) -> DataFrame:
    """Attach columns of the matching reference row to every event.

    ``reference`` rows with equal key and time are ranked by ``ref_order``
    then the remaining columns; the greatest wins.  ``attach`` maps output
    names to reference columns.  Events without key, time or a reference row
    at or before them get NULLs.  Repeated events stay as they are.
    """
    rest = [c for c in reference.columns if c not in (ref_key, ref_time, *ref_order)]
    known = reference.select(F.col(ref_key).alias("key"), F.col(ref_time).alias("at"),
                             F.struct(ref_time, *ref_order, *rest).alias("found"))
    asked = events.select(F.col(event_key).alias("key"), F.col(event_time).alias("at"), F.struct(*events.columns).alias("event"))
    placed = F.col("key").isNotNull() & F.col("at").isNotNull()
    marks = (known.unionByName(asked, allowMissingColumns=True).filter(placed).withColumn("day", F.to_date("at")))

    # A reference row at the time of an event comes before it.
    so_far = (Window.partitionBy("key", "day").orderBy("at", F.col("event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = marks.withColumn("found", F.max("found").over(so_far)).filter(F.col("event").isNotNull())
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy("key", "day").agg(F.max("found").alias("found"))
               .select("key", "day", F.max("found").over(earlier).alias("carried")))
    found = (same_day.join(carried, ["key", "day"], "left")
             .select("event", F.coalesce("found", "carried").alias("found"))
             .unionByName(asked.filter(~placed).select("event"), allowMissingColumns=True))
    return found.select("event.*", *[F.col("found")[source].alias(name) for name, source in attach.items()])
