"""Declared schemas of the raw retail tables and of the run outputs.

Types are declared, never inferred: ids are 64-bit (article numbers exceed 32
bits), measures are doubles, flags integers, and the events calendar keeps its
date as text until it is parsed.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["date", "store_id", "product_id"]
PAIR = ["store_id", "product_id"]

_KEY_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
]

SIGNAL = T.StructType(_KEY_FIELDS + [T.StructField("value", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "sales_history": T.StructType(
        _KEY_FIELDS
        + [
            T.StructField("units_sold", T.LongType()),
            T.StructField("sell_price", T.DoubleType()),
            T.StructField("inventory_on_hand", T.LongType()),
            T.StructField("stockout_flag", T.IntegerType()),
        ]
    ),
    "promotions": T.StructType(
        _KEY_FIELDS
        + [
            T.StructField("promo_type", T.StringType()),
            T.StructField("discount_pct", T.DoubleType()),
            T.StructField("display_flag", T.BooleanType()),
            T.StructField("campaign_name", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("subcategory", T.StringType()),
            T.StructField("brand", T.StringType()),
            T.StructField("mrp", T.DoubleType()),
            T.StructField("shelf_life_days", T.IntegerType()),
            T.StructField("lead_time_days", T.IntegerType()),
        ]
    ),
    "stores": T.StructType(
        [
            T.StructField("store_id", T.LongType()),
            T.StructField("store_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("store_type", T.StringType()),
            T.StructField("store_size_sqft", T.IntegerType()),
        ]
    ),
    "weather": T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("city", T.StringType()),
            T.StructField("avg_temp", T.DoubleType()),
            T.StructField("rainfall_mm", T.DoubleType()),
            T.StructField("humidity", T.DoubleType()),
            T.StructField("weather_condition", T.StringType()),
        ]
    ),
    "events_calendar": T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("event_name", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("impact_level", T.StringType()),
        ]
    ),
    "feature_store": SIGNAL,
    "web_traffic_signals": SIGNAL,
    "store_capacity": SIGNAL,
    "supplier_lead_times": SIGNAL,
    "demand_volatility": SIGNAL,
    "price_history": SIGNAL,
    "realtime_signals": SIGNAL,
    "forecast_review": SIGNAL,
    "reviewer_edits": T.StructType(
        _KEY_FIELDS
        + [
            T.StructField("predicted_units", T.DoubleType()),
            T.StructField("adjusted_units", T.DoubleType()),
            T.StructField("status", T.StringType()),
            T.StructField("reviewer_notes", T.StringType()),
            T.StructField("reviewed_by", T.StringType()),
            T.StructField("reviewed_at", T.TimestampType()),
        ]
    ),
}

# The twelve tables a daily run reads.
RETAIL_TABLES = [
    "sales_history",
    "promotions",
    "products",
    "stores",
    "weather",
    "events_calendar",
    "feature_store",
    "web_traffic_signals",
    "store_capacity",
    "supplier_lead_times",
    "demand_volatility",
    "reviewer_edits",
]

# Daily signals that a run uses only when asked to.
OPTIONAL_TABLES = ["price_history", "realtime_signals", "forecast_review"]

# Output tables of a scoring run: the dashboard (and alerts) column list and
# the narrow forecast list.
DASHBOARD_COLUMNS = [
    "date",
    "city",
    "store_id",
    "product_id",
    "units_sold",
    "predicted_units",
    "adjusted_demand",
    "recommended_inventory",
    "safety_stock",
    "lead_time_demand",
    "inventory_on_hand",
    "stockout_flag",
    "stockout_risk",
    "overstock_risk",
    "stockout_probability",
    "risk_severity",
    "reason_flags",
    "promo_flag",
    "discount_pct",
    "impact_score",
    "is_weekend",
    "volatility_score",
]

# The first day of a row's month, by which these outputs are partitioned.
MONTH_COL = "sales_month"

FORECAST_COLUMNS = [
    "date",
    "city",
    "store_id",
    "product_id",
    "predicted_units",
    "adjusted_demand",
    "recommended_inventory",
    "reason_flags",
]

# The 40 model features, in the order the model sees them.  The two ids
# enter as plain numbers under their own feature names.
FEATURES = [
    "lag_7",
    "lag_14",
    "rolling_avg_7",
    "lag_ratio",
    "feature_store_score",
    "promo_flag",
    "event_flag",
    "discount_pct",
    "display_flag",
    "impact_score",
    "is_weekend",
    "day_of_week",
    "month",
    "quarter",
    "week_of_year",
    "is_rainy",
    "avg_temp",
    "rainfall_mm",
    "humidity",
    "inventory_on_hand",
    "stockout_flag",
    "effective_lead_time",
    "safety_stock_days",
    "reorder_point",
    "tariff_risk_flag",
    "shelf_life_days",
    "mrp",
    "regular_price",
    "promo_price",
    "price_discount_depth",
    "price_index",
    "web_signal_score",
    "page_views",
    "add_to_cart_count",
    "search_rank",
    "online_interest_score",
    "volatility_score",
    "high_volatility",
    "store_id_feature",
    "product_id_feature",
]
