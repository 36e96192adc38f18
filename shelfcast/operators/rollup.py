"""The daily rollup: what the dashboard reports need of the scored rows, in one small table.

One pass over the scored rows gives three levels by grouping sets: per day, city,
promotion, event and risk; per store; and per product.  Its size follows the
calendar and the dimensions, not the sales.  The functions in ``reports`` take a
rollup in place of scored rows: measures are sums there, and ``rows`` and
``demand_rows`` say over how many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = ["date", "city", "promo_flag", "event_flag", "stockout_risk", "overstock_risk"]


def daily_rollup(scored: DataFrame, ample: float = 1.5) -> DataFrame:
    """Rows, demand and units per ``level``: ``day``, ``store`` or ``product``.

    ``short_rows`` counts demand above the stock on hand and ``ample_rows`` stock
    above ``ample`` times the demand.
    """
    demand, stock = F.col("adjusted_demand"), F.col("inventory_on_hand").cast("double")
    keys = [*DAY, "store_id", "product_id"]
    sums = scored.groupingSets([DAY, ["store_id"], ["product_id"]], *keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(demand).alias("demand_rows"),
        F.sum(demand).alias("adjusted_demand"),
        F.sum("units_sold").alias("units_sold"),
        F.count_if(demand > stock).alias("short_rows"),
        F.count_if(stock > F.lit(ample) * demand).alias("ample_rows"),
        F.grouping("store_id").alias("_no_store"),
        F.grouping("product_id").alias("_no_product"),
    )
    level = F.when(F.col("_no_store") == 0, "store").when(F.col("_no_product") == 0, "product").otherwise("day")
    return sums.withColumn("level", level).drop("_no_store", "_no_product")
