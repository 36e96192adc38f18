"""The daily panel and the model's feature matrix.

``build_daily_panel`` denormalises the sales rows with every side table in
one lazy plan.  The sales rows and every table that joins them by day or by pair are
dealt out by store and product, so the sales rows are shuffled and sorted once, while
they are narrow, however few files hold them.  All these joins, and the reviewer bias
after them, find matching rows side by side.  A pair has a few rows for each day, so no
task is filled by one key.  The dimensions, with their long texts, come last and are
left to the planner (broadcast when small, sort-merge otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.operators import clean, features, joins
from shelfcast.operators.dedup import dedup_signal, first_per_key
from shelfcast.session import join_by_part_of_keys
from shelfcast.sources.schemas import FEATURES, KEY, PAIR
from shelfcast.sources.tables import ORDER_COL

PANEL_COLUMNS = [
    "date",
    "store_id",
    "product_id",
    "units_sold",
    "sell_price",
    "inventory_on_hand",
    "stockout_flag",
    "feature_store_score",
    "web_signal_score",
    "promo_type",
    "discount_pct",
    "display_flag",
    "promo_flag",
    "city",
    "event_name",
    "impact_score",
    "event_flag",
    "avg_temp",
    "rainfall_mm",
    "humidity",
    "weather_condition",
    "lead_time_days",
    "shelf_life_days",
    "mrp",
    "safety_stock_days",
    "reorder_point",
    "avg_lead_time_days",
    "tariff_risk_flag",
    "volatility_score",
    "regular_price",
    "promo_price",
    "lag_7",
    "lag_14",
    "rolling_avg_7",
    "page_views",
    "add_to_cart_count",
    "search_rank",
]

OPTIONAL_PANEL_COLUMNS = ["price_index", "signal_strength"]

# Columns that only a side table brings and that stay null without it.
UNMATCHED_COLUMNS = {
    "feature_store_score": "double",
    "web_signal_score": "double",
    "promo_type": "string",
    "display_flag": "boolean",
    "city": "string",
    "event_name": "string",
    "impact_score": "int",
    "avg_temp": "double",
    "rainfall_mm": "double",
    "humidity": "double",
    "weather_condition": "string",
    "lead_time_days": "int",
    "shelf_life_days": "int",
    "mrp": "double",
    "volatility_score": "double",
}


# The daily key with the pair first: rows in this order are also in the order of their pairs.
DAILY = [*PAIR, "date"]

# Reduced side tables: name -> (join keys, columns it adds).
SIDE_LAYOUT = {
    "feature_store": (DAILY, ["feature_store_score"]),
    "price_history": (DAILY, ["price_index"]),
    "web_traffic_signals": (DAILY, ["web_signal_score"]),
    "promotions": (DAILY, ["discount_pct", "display_flag", "promo_type"]),
    "stores": (["store_id"], ["city"]),
    "events_calendar": (["date", "city"], ["event_name", "impact_score"]),
    "weather": (["date", "city"], joins.WEATHER_COLUMNS),
    "products": (["product_id"], joins.PRODUCT_COLUMNS),
    "store_capacity": (PAIR, ["safety_stock_days", "reorder_point"]),
    "supplier_lead_times": (PAIR, ["avg_lead_time_days", "tariff_risk_flag"]),
    "demand_volatility": (PAIR, ["volatility_score"]),
    "realtime_signals": (DAILY, ["signal_strength"]),
}


def reduce_side_tables(tables: dict, rules: RuleConfig = DEFAULT_RULES, placed: bool = False) -> dict[str, DataFrame]:
    """Every present side table reduced to one row per join key, ready to join.

    Only tables present in ``tables`` appear.  A stream or a repeated run can
    reduce (and write) these once and pass them to ``join_side_tables``, so
    each batch joins small keyed tables instead of re-reducing the raw ones.
    ``placed`` tables lie in buckets of store and product and stay where they are.
    """
    reducers = {
        "feature_store": lambda t: dedup_signal(t, "feature_store_score", DAILY),
        "price_history": lambda t: dedup_signal(t, "price_index", DAILY),
        "web_traffic_signals": lambda t: dedup_signal(t, "web_signal_score", DAILY),
        "promotions": lambda t: first_per_key(t, DAILY, SIDE_LAYOUT["promotions"][1]),
        "stores": joins.store_city,
        "events_calendar": joins.event_impacts,
        "weather": lambda t: first_per_key(t, ["date", "city"], joins.WEATHER_COLUMNS),
        "products": lambda t: first_per_key(t, ["product_id"], joins.PRODUCT_COLUMNS),
        "store_capacity": lambda t: joins.capacity_profile(t, rules),
        "supplier_lead_times": lambda t: joins.supplier_profile(t, rules),
        "demand_volatility": lambda t: joins.volatility_profile(t, rules),
        "realtime_signals": lambda t: dedup_signal(t, "signal_strength", DAILY),
    }
    out = {}
    for name, reduce in reducers.items():
        table = tables.get(name)
        if table is not None:
            keys, cols = SIDE_LAYOUT[name]
            if keys == DAILY and not placed:
                table = table.repartition(*PAIR)
            out[name] = reduce(table).select(*keys, *cols)
    return out


def join_side_tables(
    sales: DataFrame,
    tables: dict,
    rules: RuleConfig = DEFAULT_RULES,
    discount_unit: str = "auto",
    sides: dict[str, DataFrame] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Sales rows with every side table attached (before derived columns and the fill).

    ``sides`` are side tables already reduced by ``reduce_side_tables``;
    without them the raw tables in ``tables`` are reduced here.  A side table
    that is absent gets its documented default instead of a join.  ``placed``
    sales and side tables lie in buckets of store and product already.
    """
    if sides is None:
        sides = reduce_side_tables(tables, rules, placed)

    def attach(df: DataFrame, name: str) -> DataFrame:
        keys = SIDE_LAYOUT[name][0]
        side = sides[name].hint("merge") if keys == DAILY else sides[name]
        return df.join(side, on=list(keys), how="left")

    join_by_part_of_keys(sales.sparkSession)
    by_pair = any(SIDE_LAYOUT[name][0] in (DAILY, PAIR) for name in sides)
    df = sales.repartition(*PAIR) if by_pair and not placed else sales
    for name in ("feature_store", "price_history", "web_traffic_signals", "realtime_signals", "promotions"):
        if name in sides:
            df = attach(df, name)
    if isinstance(discount_unit, str) and discount_unit == "auto" and "promotions" in sides:
        promotions = tables.get("promotions")
        discount_unit = joins.discount_in_percent(sales, sides["promotions"] if promotions is None else promotions, rules)
    df = clean.normalize_discount(df, unit=discount_unit, rules=rules)
    # The profiles find the rows where the daily tables left them, before the dimensions widen them.
    for name in ("store_capacity", "supplier_lead_times", "demand_volatility"):
        if name in sides:
            df = attach(df, name)
    if "stores" in sides:
        df = attach(df, "stores")
    elif "events_calendar" in sides or "weather" in sides:
        df = df.withColumn("city", F.lit(None).cast("string"))
    if "events_calendar" in sides:
        df = attach(df, "events_calendar")
        df = df.withColumn("event_flag", F.coalesce((F.col("impact_score") > 0).cast("int"), F.lit(0)))
    else:
        df = df.withColumn("event_flag", F.lit(0))
    for name in ("weather", "products"):
        if name in sides:
            df = attach(df, name)
    df = features.derive_prices(df)
    if "store_capacity" not in sides:
        df = df.withColumns({"safety_stock_days": F.lit(7.0), "reorder_point": F.lit(14.0)})
    if "supplier_lead_times" not in sides:
        lead = F.col("lead_time_days") if "lead_time_days" in df.columns else F.lit(7)
        df = df.withColumns({"avg_lead_time_days": lead.cast("double"), "tariff_risk_flag": F.lit(0)})
    return df


def build_daily_panel(
    tables: dict,
    rules: RuleConfig = DEFAULT_RULES,
    discount_unit: str = "auto",
    keep_order: bool = False,
    fill: bool = True,
    keep_label: bool = False,
    sides: dict[str, DataFrame] | None = None,
    placed: bool = False,
) -> DataFrame:
    """One wide row per sales row, with joined, derived and filled columns.

    Repeated sales rows and null-date rows are kept; null keys match nothing.
    ``keep_order`` carries the sales rows' arrival order (``_ord``) along,
    for reproducible sampling and splitting; ``keep_label`` adds ``label``,
    the raw ``units_sold`` as a double before the null fill.
    """
    sales = tables["sales_history"]
    if ORDER_COL not in sales.columns:
        keep_order = False
    if not keep_order and ORDER_COL in sales.columns:
        sales = sales.drop(ORDER_COL)
    df = join_side_tables(sales, tables, rules, discount_unit, sides, placed)
    df = features.proxy_lags(df)
    df = features.web_metrics(df)
    if keep_label:
        df = df.withColumn("label", F.col("units_sold").cast("double"))
    df = df.withColumns({c: F.lit(None).cast(t) for c, t in UNMATCHED_COLUMNS.items() if c not in df.columns})
    if fill:
        # The ids are never null and stay as they are, so later joins on them reuse the partitioning.
        df = clean.fill_missing(df, skip=(ORDER_COL, "label", *PAIR))
    cols = [c for c in PANEL_COLUMNS if c in df.columns]
    cols += [c for c in OPTIONAL_PANEL_COLUMNS if c in df.columns]
    if keep_label:
        cols.append("label")
    if keep_order:
        cols.append(ORDER_COL)
    return df.select(*cols)


def add_feature_columns(panel: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The panel plus calendar, condition, price-depth, online, lead-time and ratio features."""
    df = features.calendar_features(panel)
    df = features.condition_flags(df, rules)
    df = features.discount_depth(df)
    df = features.online_interest(df)
    df = features.effective_lead_time(df)
    df = features.lag_ratio(df)
    if "price_index" not in df.columns:
        df = df.withColumn("price_index", F.lit(0.0))
    return df.withColumns(
        {
            "store_id_feature": F.col("store_id").cast("double"),
            "product_id_feature": F.col("product_id").cast("double"),
        }
    )


def feature_matrix(wide: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keys plus the 40 model features as doubles (booleans 1/0, nulls 0)."""
    keep = ("date", "store_id", "product_id") + tuple(extra)
    coerced = clean.coerce_numeric(wide.select(*keep, *[c for c in FEATURES if c in wide.columns]), keep=keep)
    have = set(coerced.columns)
    return coerced.select(*keep, *[F.col(c) if c in have else F.lit(0.0).alias(c) for c in FEATURES])


def build_feature_matrix(
    tables: dict,
    rules: RuleConfig = DEFAULT_RULES,
    discount_unit: str = "auto",
    keep_order: bool = False,
    with_label: bool = False,
) -> DataFrame:
    """Keys and the 40 double features per sales row (optionally the label and arrival order)."""
    wide = add_feature_columns(
        build_daily_panel(tables, rules, discount_unit, keep_order=keep_order, keep_label=with_label),
        rules,
    )
    extra: tuple[str, ...] = ()
    if with_label:
        extra += ("label",)
    if keep_order and ORDER_COL in wide.columns:
        extra += (ORDER_COL,)
    return feature_matrix(wide, extra)
