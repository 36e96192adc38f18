"""Jobs that prepare the daily panel, one per step, each ``(spark, root) -> DataFrame``.

``root`` is the folder holding the raw tables.  Every job reads the whole
tables it needs and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import clean, features, joins
from shelfcast.plans import memo
from shelfcast.operators.dedup import dedup_signal
from shelfcast.plans.panel import (
    PANEL_COLUMNS,
    add_feature_columns,
    build_daily_panel as _panel,
    build_feature_matrix as _feature_matrix,
)
from shelfcast.operators.lags import trailing_lags
from shelfcast.sources.schemas import KEY
from shelfcast.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_history")


def coerce_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """The events calendar with its text dates parsed strictly; bad dates null, no row dropped."""
    return clean.coerce_event_dates(read_table(spark, root, "events_calendar"))


def dedup_signal_first(spark: SparkSession, root: str) -> DataFrame:
    """The demand-signal table reduced to its first-arrived score per daily key."""
    fs = read_table(spark, root, "feature_store", with_order=True)
    return dedup_signal(fs, "feature_store_score", KEY)


def join_daily_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with its demand-signal and web-interest scores."""
    t = memo.tables(spark, root, "sales_history", "feature_store", "web_traffic_signals")
    df = joins.join_daily_signals(t["sales_history"].drop("_ord"), t["feature_store"], t["web_traffic_signals"])
    return df.select(*KEY, "units_sold", "feature_store_score", "web_signal_score")


def join_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with the first promotion listed for its daily key, as stored."""
    t = memo.tables(spark, root, "sales_history", "promotions")
    df = joins.join_promotions(t["sales_history"].drop("_ord"), t["promotions"])
    return df.select(*KEY, "promo_type", "discount_pct", "display_flag")


def normalize_discount(spark: SparkSession, root: str) -> DataFrame:
    """Promotion discounts in percent points (unit decided once) and the promotion flag."""
    t = memo.tables(spark, root, "sales_history", "promotions")
    df = joins.join_promotions(t["sales_history"].drop("_ord"), t["promotions"])
    return clean.normalize_discount(df).select(*KEY, "discount_pct", "promo_flag")


def join_store_city(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with its store's city."""
    t = memo.tables(spark, root, "sales_history", "stores")
    return joins.join_store_city(t["sales_history"].drop("_ord"), t["stores"]).select(*KEY, "city")


def _with_city(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    t = memo.tables(spark, root, "sales_history", "stores", "events_calendar", "weather")
    return joins.join_store_city(t["sales_history"].drop("_ord"), t["stores"]), t


def join_events_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with the first local event of its date and city and its impact score."""
    df, t = _with_city(spark, root)
    return joins.join_events(df, t["events_calendar"]).select(
        *KEY, "city", "event_name", "impact_score", "event_flag"
    )


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with the day's weather reading for its city."""
    df, t = _with_city(spark, root)
    return joins.join_weather(df, t["weather"]).select(*KEY, "city", *joins.WEATHER_COLUMNS)


def join_products(spark: SparkSession, root: str) -> DataFrame:
    """Each sales row with its product's lead time, shelf life and list price."""
    t = memo.tables(spark, root, "sales_history", "products")
    return joins.join_products(t["sales_history"].drop("_ord"), t["products"]).select(
        *KEY, *joins.PRODUCT_COLUMNS
    )


def capacity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: capacity score, safety-stock days and reorder point."""
    return joins.capacity_profile(read_table(spark, root, "store_capacity", with_order=True))


def supplier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: supplier lead-time score, average lead time, tariff-risk flag."""
    return joins.supplier_profile(read_table(spark, root, "supplier_lead_times", with_order=True))


def volatility_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per store and product: demand-volatility score and the high-volatility flag."""
    return joins.volatility_profile(read_table(spark, root, "demand_volatility", with_order=True))


def derive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Regular and promotional shelf price of each sales row."""
    t = memo.tables(spark, root, "sales_history", "products", "promotions", "stores")
    df = joins.join_promotions(t["sales_history"].drop("_ord"), t["promotions"])
    df = clean.normalize_discount(df)
    df = joins.join_products(df, t["products"])
    return features.derive_prices(df).select(*KEY, "regular_price", "promo_price")


def proxy_lags(spark: SparkSession, root: str) -> DataFrame:
    """Same-row lag proxies: units sold scaled by the demand-signal score."""
    t = memo.tables(spark, root, "sales_history", "feature_store")
    df = joins.join_daily_signals(t["sales_history"].drop("_ord"), t["feature_store"], None)
    return features.proxy_lags(df).select(*KEY, "lag_7", "lag_14", "rolling_avg_7")


def web_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Page views, add-to-cart count and search rank from the web-interest score."""
    t = memo.tables(spark, root, "sales_history", "web_traffic_signals")
    df = joins.join_daily_signals(t["sales_history"].drop("_ord"), None, t["web_traffic_signals"])
    return features.web_metrics(df).select(*KEY, "page_views", "add_to_cart_count", "search_rank")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday, weekend flag, month, quarter and ISO week of each sales row."""
    return features.calendar_features(_sales(spark, root)).select(
        *KEY, "day_of_week", "is_weekend", "month", "quarter", "week_of_year"
    )


def _shared_panel(spark: SparkSession, root: str) -> DataFrame:
    return memo.shared(spark, root, "panel", lambda: _panel(memo.tables(spark, root)))


def build_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """One wide, filled row per sales row with every side table and derived column."""
    return _shared_panel(spark, root).select(*PANEL_COLUMNS)


def fill_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """The filled panel's representative columns (numbers 0, flags false, text unknown)."""
    return _shared_panel(spark, root).select(
        *KEY,
        "units_sold",
        "inventory_on_hand",
        "discount_pct",
        "city",
        "weather_condition",
        "display_flag",
        "safety_stock_days",
    )


def coerce_numeric_features(spark: SparkSession, root: str) -> DataFrame:
    """The panel turned into numbers only; keys kept unchanged beside the coerced copies."""
    coerced = clean.coerce_numeric(_shared_panel(spark, root))
    return coerced.select(*KEY, "display_flag", "promo_flag", "impact_score", "units_sold")


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return memo.shared(spark, root, "wide", lambda: add_feature_columns(_shared_panel(spark, root)))


def condition_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rainy-day and high-volatility flags of each panel row."""
    return _wide(spark, root).select(*KEY, "is_rainy", "high_volatility")


def discount_depth(spark: SparkSession, root: str) -> DataFrame:
    """Relative depth of the promotional price cut, in [0, 1]."""
    return _wide(spark, root).select(*KEY, "price_discount_depth")


def online_interest(spark: SparkSession, root: str) -> DataFrame:
    """Online interest score from page views and add-to-cart counts."""
    return _wide(spark, root).select(*KEY, "online_interest_score")


def effective_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Lead time to plan with: supplier average when known, else the product's own."""
    return _wide(spark, root).select(*KEY, "effective_lead_time")


def lag_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Ratio of the 7-day to the 14-day lag proxy, 1 when either is missing or zero."""
    return _wide(spark, root).select(*KEY, "lag_ratio")


def build_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Keys and the model's 40 numeric features per sales row."""
    return _feature_matrix(memo.tables(spark, root))


def true_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Real trailing demand per store and product: units 7 and 14 days earlier, mean of the prior 7 days.

    Sales are first summed per (store, product, date), so each window
    partition holds at most one row per calendar day of its pair, whatever
    the skew of the raw rows.  The windows are range frames on the day
    number, so missing days are never filled.
    """
    return trailing_lags(_sales(spark, root))

