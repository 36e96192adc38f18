"""True trailing demand features per store and product.

The raw rows are first summed per (store, product, date), so a window
partition holds at most one row per calendar day of its pair: its size is
bounded by the calendar, not by how many raw rows a hot product has.
Range frames over the day number look back in time only, and days without
rows are never filled with zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.schemas import PAIR


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold summed per (store, product, date); null dates left out, all-null sums null."""
    return (
        sales.filter(F.col("date").isNotNull())
        .groupBy(*PAIR, "date")
        .agg(F.sum("units_sold").alias("units_sold"))
    )


def add_trailing_lags(daily: DataFrame, value: str = "units_sold") -> DataFrame:
    """``lag_7``, ``lag_14`` (value exactly 7 / 14 days earlier) and ``rolling_avg_7`` (mean of days -7..-1)."""
    day = F.unix_date("date")
    w = Window.partitionBy(*PAIR).orderBy(day)
    return daily.select(
        *PAIR,
        "date",
        value,
        F.first(value).over(w.rangeBetween(-7, -7)).alias("lag_7"),
        F.first(value).over(w.rangeBetween(-14, -14)).alias("lag_14"),
        F.avg(value).over(w.rangeBetween(-7, -1)).alias("rolling_avg_7"),
    )


def trailing_lags(sales: DataFrame) -> DataFrame:
    return add_trailing_lags(daily_units(sales))
