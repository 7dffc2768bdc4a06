"""Previous and next row within a key, in time order, without a window over the whole key.

``lag``/``lead`` over a key sort all of its rows in one task, and one key may
hold a third of the table.  Here the windows cover one key and day.  The first
and last row of each day then find their neighbours among the day before and
after through a summary with one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def with_neighbours(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str | Column],
                    columns: Sequence[str], previous: bool = True, following: bool = False,
                    rank_in_key: bool = False) -> DataFrame:
    """Attach the previous and/or next row's ``columns`` within each key.

    Rows are ordered by ``time`` (NULL first), then by ``order``.  Adds
    ``prev_<c>`` and ``has_prev`` (and ``next_<c>``, ``has_next``); the value
    columns are NULL and the flag false on a key's first (last) row.  Rows
    with NULL keys form their own group, as in a window.  With ``rank_in_key``
    the 1-based position within the key is added.  Rows that tie on every sort
    column come in no fixed order.
    """
    days = df.withColumns({"__day": F.to_date(time), "__row": F.struct(*columns)})
    within = Window.partitionBy(*keys, "__day").orderBy(F.col(time).asc_nulls_first(), *_sort_columns(order))
    across = Window.partitionBy(*keys).orderBy(F.col("__day").asc_nulls_first())
    ranked = days.withColumns({"__before": F.lag("__row").over(within), "__after": F.lead("__row").over(within),
                               "__place": F.row_number().over(within)})
    # The struct of a row is never NULL, so a NULL neighbour marks the first or last row of a day.
    per_day = ranked.groupBy(*keys, "__day").agg(
        F.max(F.when(F.col("__before").isNull(), F.struct("__row"))).alias("__first"),
        F.max(F.when(F.col("__after").isNull(), F.struct("__row"))).alias("__last"),
        F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1))
    linked = per_day.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.col("__day").alias("__of_day"),
        F.lag("__last").over(across)["__row"].alias("__day_before"),
        F.lead("__first").over(across)["__row"].alias("__day_after"), F.coalesce(earlier, F.lit(0)).alias("__earlier"))
    same = F.col("__day").eqNullSafe(F.col("__of_day"))
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__key{i}"))
    out = ranked.join(linked, same)
    added = []
    for name, near, far in (("prev", "__before", "__day_before"), ("next", "__after", "__day_after")):
        if previous if name == "prev" else following:
            row = F.coalesce(near, far)
            added += [row[c].alias(f"{name}_{c}") for c in columns] + [row.isNotNull().alias(f"has_{name}")]
    if rank_in_key:
        added.append((F.col("__earlier") + F.col("__place")).cast("long").alias("rank_in_key"))
    return out.select(*df.columns, *added)
