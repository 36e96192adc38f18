"""Row-wise derived columns of the panel and the model features.

All of them are plain column expressions, so they run inside whole-stage
code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.functions.numeric import half_even, ratio_or

RAINY_CONDITIONS = ["rain", "rainy", "heavy rain"]


def derive_prices(df: DataFrame) -> DataFrame:
    """``regular_price = mrp (0.8 + 0.4 index)`` (index 0.5 when missing) and the promotional price."""
    if "mrp" not in df.columns:
        return df.withColumns({"regular_price": F.lit(0.0), "promo_price": F.lit(0.0)})
    index = F.coalesce(F.col("price_index"), F.lit(0.5)) if "price_index" in df.columns else F.lit(0.5)
    regular = F.col("mrp") * (F.lit(0.8) + index * F.lit(0.4))
    disc = F.coalesce(F.col("discount_pct"), F.lit(0.0)) if "discount_pct" in df.columns else F.lit(0.0)
    return df.withColumns(
        {"regular_price": regular, "promo_price": regular * (F.lit(1.0) - disc / F.lit(100.0))}
    )


def proxy_lags(df: DataFrame) -> DataFrame:
    """Same-row lag proxies: units sold scaled by the demand-signal score, to 2 decimals.

    These use the row's own units and so leak the label into the features.
    """
    if "feature_store_score" not in df.columns:
        base = F.coalesce(F.col("units_sold"), F.lit(0)).cast("double")
        return df.withColumns({"lag_7": base, "lag_14": base, "rolling_avg_7": base})
    s = F.coalesce(F.col("feature_store_score"), F.lit(0.0))
    b = F.coalesce(F.col("units_sold"), F.lit(1)).cast("double")
    return df.withColumns(
        {
            "lag_7": half_even(b * (F.lit(0.8) + s * F.lit(0.4)), 2),
            "lag_14": half_even(b * (F.lit(0.7) + s * F.lit(0.3)), 2),
            "rolling_avg_7": half_even(b * (F.lit(0.85) + s * F.lit(0.3)), 2),
        }
    )


def web_metrics(df: DataFrame) -> DataFrame:
    """Page views, add-to-cart count and search rank from the web-interest score."""
    if "web_signal_score" not in df.columns:
        return df.withColumns(
            {
                "page_views": F.lit(0).cast("long"),
                "add_to_cart_count": F.lit(0).cast("long"),
                "search_rank": F.lit(50).cast("long"),
            }
        )
    s = F.coalesce(F.col("web_signal_score"), F.lit(0.0))
    return df.withColumns(
        {
            "page_views": half_even(s * F.lit(5000.0)).cast("long"),
            "add_to_cart_count": half_even(s * F.lit(500.0)).cast("long"),
            "search_rank": half_even((F.lit(1.0) - s) * F.lit(100.0) + F.lit(1.0)).cast("long"),
        }
    )


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0), weekend flag, month, quarter and ISO week; 0 for a null date."""
    d = F.col("date")
    dow = F.weekday(d)
    return df.withColumns(
        {
            "day_of_week": F.coalesce(dow, F.lit(0)),
            "is_weekend": F.coalesce(dow.isin(5, 6).cast("int"), F.lit(0)),
            "month": F.coalesce(F.month(d), F.lit(0)),
            "quarter": F.coalesce(F.quarter(d), F.lit(0)),
            "week_of_year": F.coalesce(F.weekofyear(d), F.lit(0)),
        }
    )


def condition_flags(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """``is_rainy`` (exact lower-cased rain labels) and ``high_volatility`` (score > 0.5)."""
    if "volatility_score" in df.columns:
        hv = F.coalesce(
            (F.col("volatility_score") > F.lit(rules.high_volatility_threshold)).cast("int"), F.lit(0)
        )
    else:
        hv = F.lit(0)
    if "weather_condition" in df.columns:
        rainy = F.coalesce(F.lower(F.col("weather_condition")).isin(RAINY_CONDITIONS).cast("int"), F.lit(0))
    else:
        rainy = F.lit(0)
    return df.withColumns({"high_volatility": hv, "is_rainy": rainy})


def discount_depth(df: DataFrame) -> DataFrame:
    """``(regular - promo) / regular`` clipped to [0, 1]; 0 when the regular price is 0."""
    if "regular_price" in df.columns and "promo_price" in df.columns:
        reg = F.col("regular_price")
        raw = F.try_divide(reg - F.col("promo_price"), F.nullif(reg, F.lit(0.0)))
        depth = F.least(F.greatest(F.coalesce(raw, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    elif "price_index" in df.columns:
        depth = F.coalesce(F.col("price_index"), F.lit(0.0))
    else:
        depth = F.lit(0.0)
    return df.withColumn("price_discount_depth", depth)


def online_interest(df: DataFrame) -> DataFrame:
    """``0.01 page_views + 0.5 add_to_cart_count`` (fallback: 100 x web score)."""
    if "page_views" in df.columns and "add_to_cart_count" in df.columns:
        v = F.col("page_views") * F.lit(0.01) + F.col("add_to_cart_count") * F.lit(0.5)
    elif "web_signal_score" in df.columns:
        v = F.col("web_signal_score") * F.lit(100.0)
    else:
        v = F.lit(0.0)
    return df.withColumn("online_interest_score", v)


def effective_lead_time(df: DataFrame) -> DataFrame:
    """Supplier average lead time when > 0, else the product's lead time; 7 with neither."""
    has_avg = "avg_lead_time_days" in df.columns
    has_own = "lead_time_days" in df.columns
    if has_avg and has_own:
        v = F.when(F.col("avg_lead_time_days") > 0, F.col("avg_lead_time_days")).otherwise(
            F.col("lead_time_days")
        )
    elif has_avg:
        v = F.col("avg_lead_time_days")
    elif has_own:
        v = F.col("lead_time_days")
    else:
        v = F.lit(7)
    return df.withColumn("effective_lead_time", v.cast("double"))


def lag_ratio(df: DataFrame) -> DataFrame:
    """``lag_7 / lag_14``, or 1 when either is 0 or null (an absent column counts as 1)."""
    l7 = F.col("lag_7") if "lag_7" in df.columns else F.lit(1.0)
    l14 = F.col("lag_14") if "lag_14" in df.columns else F.lit(1.0)
    return df.withColumn("lag_ratio", ratio_or(l7.cast("double"), l14.cast("double"), 1.0))
