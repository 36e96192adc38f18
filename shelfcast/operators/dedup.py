"""Keyed reductions: first arrival per key and latest decision per key.

Both are ``min_by`` / ``max_by`` aggregates over an ordering column: hash
aggregates when the kept values are fixed-width, sort-based aggregates when
they include text.  Either way Spark combines map-side before the shuffle,
so a key that holds a large share of the rows is reduced to one row per task
before it moves, and no group is ever collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import ORDER_COL


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] | None = None,
    order: str = ORDER_COL,
) -> DataFrame:
    """Keep, per key, the values of the row that arrived first.

    A null key part is one group of its own (SQL grouping), and a null value
    in the first row stays null even when a later row has one.
    """
    keys = list(keys)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != order]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in cols) and isinstance(types[order], _FIXED_WIDTH):
        # Fixed-width values and order: one min_by per column picks the same
        # (unique-order) row, and keeps the aggregate a hash aggregate.
        return df.groupBy(*keys).agg(*[F.min_by(F.col(c), F.col(order)).alias(c) for c in cols])
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])
    )


_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
)


def decision_order(ts_col: str = "reviewed_at", order: str = ORDER_COL) -> Column:
    """Ordering of review decisions: by time (a missing time loses), then arrival."""
    ts = F.col(ts_col)
    return F.struct(
        ts.isNotNull().alias("has_ts"),
        F.coalesce(ts, F.lit(0).cast("timestamp")).alias("ts"),
        F.col(order).alias("ord"),
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row that is greatest under ``order_col``."""
    keys = list(keys)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != ORDER_COL]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order_col).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])
    )


def dedup_signal(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """A generic ``value`` signal reduced to its first score per key, renamed ``name``."""
    return first_per_key(df.withColumnRenamed("value", name), keys, [name])
