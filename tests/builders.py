"""Small in-memory retail tables for unit tests.

Every row here is made up for the tests; none comes from real stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.schemas import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A typed table from dict rows (missing fields null), with arrival order = list order."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) + (i,) for i, r in enumerate(rows)]
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("_ord", T.LongType())])
    return spark.createDataFrame(data, full)


D = dt.date


def worked_catalog(spark: SparkSession, **overrides) -> dict:
    """The documented worked row: Saturday 2024-01-06, store 1, product 10, every side table matched."""
    day = D(2024, 1, 6)
    k = {"date": day, "store_id": 1, "product_id": 10}
    t = {
        "sales_history": [dict(k, units_sold=10, sell_price=9.5, inventory_on_hand=12, stockout_flag=1)],
        "promotions": [dict(k, promo_type="BOGO", discount_pct=0.25, display_flag=True, campaign_name="c")],
        "products": [dict(product_id=10, mrp=100.0, shelf_life_days=30, lead_time_days=5)],
        "stores": [dict(store_id=1, city="Alpha")],
        "weather": [dict(date=day, city="Alpha", avg_temp=5.0, rainfall_mm=3.0, humidity=80.0, weather_condition="Rain")],
        "events_calendar": [dict(date="2024-01-06", event_name="Fair", event_type="fair", city="Alpha", impact_level="HIGH")],
        "feature_store": [dict(k, value=0.5)],
        "web_traffic_signals": [dict(k, value=0.8)],
        "store_capacity": [dict(k, value=0.5)],
        "supplier_lead_times": [dict(k, value=0.8)],
        "demand_volatility": [dict(k, value=0.6)],
        "reviewer_edits": [],
    }
    t.update(overrides)
    return {name: table(spark, name, rows) for name, rows in t.items()}


def with_prediction(df: DataFrame, value: float) -> DataFrame:
    return df.withColumn("predicted_units", F.lit(float(value)))
