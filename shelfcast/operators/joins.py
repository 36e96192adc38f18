"""Left equi-joins that widen the daily sales rows.

Every right side is first reduced to one row per join key (first arrival),
so no join changes the row count.  No join carries a broadcast hint: the
planner broadcasts a side only when its size estimate (from the file sizes
of what it reads, an upper bound for a filtered or aggregated side) is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise plans a sort-merge
join; adaptive execution re-checks with the real shuffle sizes and splits
skewed partitions.  So the fixed-size dimensions (stores, products, weather
and events per city-day) are broadcast, while the daily-key joins, whose
right sides grow with the data, become sort-merge joins that share one
shuffle of the sales rows at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.functions.numeric import half_even
from shelfcast.operators.clean import coerce_event_dates
from shelfcast.operators.dedup import dedup_signal, first_per_key
from shelfcast.sources.schemas import KEY, PAIR
from shelfcast.sources.tables import ORDER_COL

# Event impact levels and their scores (exact upper-case text).
IMPACT_SCORES = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}


def _left(df: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.join(right, on=list(keys), how="left")


def join_daily_signals(
    df: DataFrame,
    feature_store: DataFrame | None,
    web_traffic: DataFrame | None,
    price_history: DataFrame | None = None,
) -> DataFrame:
    """Attach ``feature_store_score``, ``web_signal_score`` (and ``price_index``) on the daily key.

    A table that is not given is skipped, leaving its column absent.
    """
    for table, name in (
        (feature_store, "feature_store_score"),
        (price_history, "price_index"),
        (web_traffic, "web_signal_score"),
    ):
        if table is not None:
            df = _left(df, dedup_signal(table, name, KEY), KEY)
    return df


def join_promotions(df: DataFrame, promotions: DataFrame) -> DataFrame:
    """Attach ``promo_type``, ``discount_pct``, ``display_flag`` of the first promotion per key."""
    promo = first_per_key(promotions, KEY, ["discount_pct", "display_flag", "promo_type"])
    return _left(df, promo, KEY)


def discount_in_percent(sales: DataFrame, promotions: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> Column:
    """Whether any first promotion that meets a sales row has a discount too large to be a fraction.

    A scalar subquery.  When no promotion at all is above the limit, neither table is
    moved or compared.  Otherwise only the promotions above it meet the sales rows.
    ``promotions`` without an arrival order hold one row per key already.
    """
    limit = F.lit(rules.discount_fraction_max)
    any_large = promotions.select(F.max("discount_pct") > limit).scalar()
    first = promotions.filter(any_large)
    if ORDER_COL in promotions.columns:
        first = first_per_key(first, KEY, ["discount_pct"])
    large = first.filter(F.col("discount_pct") > limit)
    return sales.select(*KEY).filter(any_large).join(large, KEY, "left_semi").select(F.count(F.lit(1)) > 0).scalar()


def store_city(stores: DataFrame) -> DataFrame:
    return first_per_key(stores, ["store_id"], ["city"])


def join_store_city(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach the store's ``city`` as stored (no trimming or case change)."""
    return _left(df, store_city(stores), ["store_id"])


def event_impacts(events: DataFrame) -> DataFrame:
    """First event per (date, city) with ``impact_score`` 1/2/3 for LOW/MEDIUM/HIGH, else 0."""
    level = F.upper(F.col("impact_level"))
    score = F.lit(0)
    for text, value in reversed(list(IMPACT_SCORES.items())):
        score = F.when(level == F.lit(text), F.lit(value)).otherwise(score)
    parsed = coerce_event_dates(events).withColumn("impact_score", score.cast("int"))
    return first_per_key(parsed, ["date", "city"], ["event_name", "impact_score"])


def join_events(df: DataFrame, events: DataFrame) -> DataFrame:
    """Attach ``event_name``, ``impact_score`` and ``event_flag`` on (date, city)."""
    out = _left(df, event_impacts(events), ["date", "city"])
    if "event_flag" not in df.columns:
        out = out.withColumn(
            "event_flag", F.coalesce((F.col("impact_score") > 0).cast("int"), F.lit(0))
        )
    return out


WEATHER_COLUMNS = ["avg_temp", "rainfall_mm", "humidity", "weather_condition"]


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach the first weather reading per (date, city) as stored."""
    first = first_per_key(weather, ["date", "city"], WEATHER_COLUMNS)
    return _left(df, first, ["date", "city"])


PRODUCT_COLUMNS = ["lead_time_days", "shelf_life_days", "mrp"]


def join_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each product's lead time, shelf life and list price."""
    first = first_per_key(products, ["product_id"], PRODUCT_COLUMNS)
    return _left(df, first, ["product_id"])


def _score_to_days(score, rules: RuleConfig):
    return half_even(score * F.lit(rules.score_to_days_scale) + F.lit(1.0))


def _pair_scores(table: DataFrame, name: str, reduce: str) -> DataFrame:
    """One score per (store, product): the first arrival (default) or the mean of first-per-day rows."""
    if reduce == "first":
        return dedup_signal(table, name, PAIR)
    if reduce == "mean":
        daily = dedup_signal(table, name, KEY)
        return daily.groupBy(*PAIR).agg(F.avg(name).alias(name))
    raise ValueError(f"unknown reduce {reduce!r}")


def capacity_profile(
    store_capacity: DataFrame, rules: RuleConfig = DEFAULT_RULES, reduce: str = "first"
) -> DataFrame:
    """Per pair: ``capacity_score``, ``safety_stock_days = round(29 s + 1)``, ``reorder_point`` twice that."""
    s = _pair_scores(store_capacity, "capacity_score", reduce)
    days = _score_to_days(F.col("capacity_score"), rules)
    return s.select(
        *PAIR,
        "capacity_score",
        days.alias("safety_stock_days"),
        (days * F.lit(2.0)).alias("reorder_point"),
    )


def supplier_profile(
    supplier: DataFrame, rules: RuleConfig = DEFAULT_RULES, reduce: str = "first"
) -> DataFrame:
    """Per pair: ``lead_time_score``, ``avg_lead_time_days = round(29 s + 1)``, tariff flag when s > 0.7."""
    s = _pair_scores(supplier, "lead_time_score", reduce)
    score = F.col("lead_time_score")
    return s.select(
        *PAIR,
        "lead_time_score",
        _score_to_days(score, rules).alias("avg_lead_time_days"),
        F.coalesce((score > F.lit(rules.tariff_risk_threshold)).cast("int"), F.lit(0)).alias(
            "tariff_risk_flag"
        ),
    )


def volatility_profile(
    volatility: DataFrame, rules: RuleConfig = DEFAULT_RULES, reduce: str = "first"
) -> DataFrame:
    """Per pair: ``volatility_score`` and ``high_volatility`` (score > 0.5)."""
    s = _pair_scores(volatility, "volatility_score", reduce)
    return s.select(
        *PAIR,
        "volatility_score",
        F.coalesce(
            (F.col("volatility_score") > F.lit(rules.high_volatility_threshold)).cast("int"),
            F.lit(0),
        ).alias("high_volatility"),
    )
