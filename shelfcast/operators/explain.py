"""Explanation labels, risk classes and alert selection.

Labels are joined with ``concat_ws``, which skips the labels that do not
apply, so the whole explanation stays one JVM expression; no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.functions.numeric import half_even
from shelfcast.functions.text import contains_any, is_blank_or_nan

# Reason labels, in the order they are listed.
SPIKE = "Sudden Spike ↑"
DROP = "Sudden Drop ↓"
EVENT = "Festival/Event Impact"
PROMO = "Promotion Active"
WEEKEND = "Weekend Effect"
RAIN = "Rain Dampener ☔"
STOCKOUT = "Stockout Corrected"
VOLATILE = "High Volatility ⚡"
ONLINE = "High Online Interest 🛒"
TARIFF = "Supplier Tariff Risk ⚠️"
NORMAL = "Normal"

# Risk classes (the dashes are en dashes).
CRITICAL_STOCKOUT = "🔴 Critical – Stockout"
WARNING_OVERSTOCK = "🟡 Warning – Overstock"
RISK_OK = "🟢 OK"


def _num(df: DataFrame, name: str) -> Column:
    """A column, or 0 when the frame lacks it."""
    return F.coalesce(F.col(name), F.lit(0)) if name in df.columns else F.lit(0)


def reason_labels(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> Column:
    base = _num(df, "rolling_avg_7")
    pred = _num(df, "predicted_units")
    trend = (
        F.when((base > 0) & (pred > base * F.lit(rules.spike_multiplier)), F.lit(SPIKE))
        .when((base > 0) & (pred < base * F.lit(rules.drop_multiplier)), F.lit(DROP))
    )
    event = F.when((_num(df, "event_flag") == 1) | (_num(df, "impact_score") > 0), F.lit(EVENT))
    disc = _num(df, "discount_pct")
    pct_text = half_even(disc.cast("double")).cast("long").cast("string")
    promo = (
        F.when(
            (_num(df, "promo_flag") == 1) & (disc >= F.lit(rules.high_discount_pct)),
            F.concat(F.lit("High Discount ("), pct_text, F.lit("%)")),
        )
        .when(_num(df, "promo_flag") == 1, F.lit(PROMO))
    )
    text = F.concat_ws(
        ", ",
        trend,
        event,
        promo,
        F.when(_num(df, "is_weekend") == 1, F.lit(WEEKEND)),
        F.when(_num(df, "is_rainy") == 1, F.lit(RAIN)),
        F.when(_num(df, "stockout_flag") == 1, F.lit(STOCKOUT)),
        F.when(_num(df, "volatility_score") > F.lit(rules.high_volatility_threshold), F.lit(VOLATILE)),
        F.when(_num(df, "add_to_cart_count") > F.lit(rules.high_online_interest_carts), F.lit(ONLINE)),
        F.when(_num(df, "tariff_risk_flag") == 1, F.lit(TARIFF)),
    )
    return F.when(text == F.lit(""), F.lit(NORMAL)).otherwise(text)


def reason_flags(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """``reason_flags``: the ordered, comma-separated reason labels of each row, ``Normal`` if none."""
    return df.withColumn("reason_flags", reason_labels(df, rules))


def classify_risk(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Stockout and overstock risk from stock on hand against adjusted demand.

    A null stock counts as 0.  Without a stock column every row is ``Unknown``;
    without a demand column the frame is returned unchanged.
    """
    if "adjusted_demand" not in df.columns:
        return df
    if "inventory_on_hand" not in df.columns:
        return df.withColumns(
            {
                "stockout_risk": F.lit(False),
                "overstock_risk": F.lit(False),
                "stockout_probability": F.lit("Unknown"),
                "risk_severity": F.lit("Unknown"),
            }
        )
    inv = F.coalesce(F.col("inventory_on_hand"), F.lit(0)).cast("double")
    demand = F.col("adjusted_demand")
    stock = F.coalesce(inv < demand, F.lit(False))
    over = F.coalesce(inv > demand * F.lit(rules.overstock_multiplier), F.lit(False))
    return df.withColumns(
        {
            "stockout_risk": stock,
            "overstock_risk": over,
            "stockout_probability": F.when(stock, F.lit("High")).otherwise(F.lit("Low")),
            "risk_severity": F.when(stock, F.lit(CRITICAL_STOCKOUT))
            .when(over, F.lit(WARNING_OVERSTOCK))
            .otherwise(F.lit(RISK_OK)),
        }
    )


def select_alerts(df: DataFrame) -> DataFrame:
    """Rows classed critical-stockout or warning-overstock."""
    return df.filter(F.col("risk_severity").isin(CRITICAL_STOCKOUT, WARNING_OVERSTOCK))


# Review categories and the words (case-insensitive) that signal them.
CATEGORY_WORDS = [
    ("Sudden Spike", ["spike", "surge"]),
    ("Sudden Drop", ["drop", "decline"]),
    ("Event Conflict", ["event", "festival", "holiday", "conflict"]),
]
CATEGORY_TEXT_LIMIT = 40


def flag_categories(df: DataFrame, col: str = "reason_flags") -> DataFrame:
    """``categories``: review categories found in the reason text (multi-label).

    No match gives the text itself, cut to 40 characters with an ellipsis;
    a null, blank, ``nan`` or ``none`` text gives ``['—']``.
    """
    text = F.col(col)
    found = F.array_compact(
        F.array(*[F.when(contains_any(text, words), F.lit(name)) for name, words in CATEGORY_WORDS])
    )
    cut = F.when(
        F.length(text) > CATEGORY_TEXT_LIMIT,
        F.concat(F.substring(text, 1, CATEGORY_TEXT_LIMIT), F.lit("…")),
    ).otherwise(text)
    empty = is_blank_or_nan(text) | (F.lower(F.trim(text)) == F.lit("none"))
    return df.withColumn(
        "categories",
        F.when(empty, F.array(F.lit("—")))
        .when(F.size(found) > 0, found)
        .otherwise(F.array(cut)),
    )
