"""One row per key: the latest (or first) version of each record.

The version order is a struct of the ordering columns followed by every
other column in table order, so ties are broken deterministically and exact
duplicates collapse.  ``max``/``min`` over that struct is an ordinary
aggregate: Spark computes a partial result per map task before the shuffle,
so a key that holds a large share of the rows is combined where it lies
instead of being sorted in one task, as a window over the key would be.
Struct comparison puts NULL fields lowest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _version(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             order_names: Sequence[str], needed: Sequence[str] | None = None) -> Column:
    rest = [c for c in df.columns if c not in keys and c not in order_names]
    if needed is not None:
        # Fields after the last needed one only break ties among rows that
        # already agree on every needed field, so they cannot change the pick.
        last = max((i for i, c in enumerate(rest) if c in needed), default=-1)
        rest = rest[:last + 1]
    fields = [o.alias(n) if isinstance(o, Column) else F.col(o) for o, n in zip(order, order_names)]
    return F.struct(*fields, *[F.col(c) for c in rest])


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
                 latest: bool = True, keep_null_keys: bool = False,
                 columns: Sequence[str] | None = None, measures: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per non-NULL key: greatest (``latest``) or least version.

    ``order`` lists the leading sort columns (names or computed columns);
    the remaining columns follow in table order.  Rows with a NULL key are
    dropped, or passed through unchanged with ``keep_null_keys``.

    ``columns`` names the non-key columns the caller needs; the result then
    holds only the keys and those columns, and the version struct stops at
    the last of them in table order.  The picked values are the same as with
    every column, but the scan reads only what the pick depends on, so a
    wide text column after the needed ones is never read.

    ``measures`` are aggregates over all versions of a key, by name.  They
    become further columns, found in the same pass as the pick; rows passed
    through by ``keep_null_keys`` have NULL there.
    """
    keys, measures = list(keys), measures or {}
    order_names = [o if isinstance(o, str) else f"__order{i}" for i, o in enumerate(order)]
    out = list(df.columns) if columns is None else [c for c in df.columns if c in keys or c in columns]
    version = _version(df, keys, order, order_names, columns)
    agg = F.max(version) if latest else F.min(version)
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    picked = (df.filter(key_ok)
                .groupBy(*keys)
                .agg(agg.alias("__v"), *[m.alias(name) for name, m in measures.items()])
                .select(*keys, "__v.*", *measures)
                .select(*out, *measures))
    if keep_null_keys:
        picked = picked.unionByName(df.filter(~key_ok).select(*out), allowMissingColumns=bool(measures))
    return picked


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
                   keep_null_keys: bool = False, columns: Sequence[str] | None = None,
                   measures: Mapping[str, Column] | None = None) -> DataFrame:
    """Greatest version per key (see ``pick_per_key``)."""
    return pick_per_key(df, keys, order, latest=True, keep_null_keys=keep_null_keys, columns=columns, measures=measures)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Least version per key (see ``pick_per_key``)."""
    return pick_per_key(df, keys, order, latest=False, columns=columns)
