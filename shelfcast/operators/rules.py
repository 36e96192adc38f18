"""Business rules on the predicted units and inventory sizing.

Demand adjustments multiply in a fixed order and compound; a rule whose
input column is absent is skipped.  Inventory sizing follows from the
adjusted demand before reviewer feedback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig


def _factor(cond: Column, factor: Column | float) -> Column:
    """``factor`` where ``cond`` holds, else 1.0 (a null condition counts as false)."""
    f = factor if isinstance(factor, Column) else F.lit(factor)
    return F.when(F.coalesce(cond, F.lit(False)), f).otherwise(F.lit(1.0))


def demand_adjustments(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """``adjusted_demand`` from ``predicted_units`` after the uplift and dampening rules.

    Order: stockout, promotion depth, event impact, weekend, rain, real-time
    signal spike; then clipped at 0.  Each rule multiplies by its factor or
    by 1.0, so the products are the same floating-point operations, in the
    same order, as applying the rules one after the other.
    """
    cols = set(df.columns)
    factors = [_factor(F.col("stockout_flag") == 1, rules.stockout_uplift)]
    if "discount_pct" in cols and "promo_flag" in cols:
        factors.append(_factor(F.col("promo_flag") == 1, F.lit(1.0) + F.col("discount_pct") / F.lit(100.0)))
    if "impact_score" in cols:
        impact = F.col("impact_score")
        factors.append(
            F.when(impact == 1, F.lit(rules.event_low_uplift))
            .when(impact == 2, F.lit(rules.event_medium_uplift))
            .when(impact == 3, F.lit(rules.event_high_uplift))
            .otherwise(F.lit(1.0))
        )
    if "is_weekend" in cols:
        factors.append(_factor(F.col("is_weekend") == 1, rules.weekend_uplift))
    if "is_rainy" in cols:
        factors.append(_factor(F.col("is_rainy") == 1, rules.rain_dampener))
    if "signal_strength" in cols:
        factors.append(
            _factor(F.col("signal_strength") > F.lit(rules.signal_spike_threshold), rules.signal_spike_uplift)
        )
    v = F.col("predicted_units").cast("double")
    for f in factors:
        v = v * f
    return df.withColumn("adjusted_demand", F.greatest(v, F.lit(0.0)))


def inventory_recommendation(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Safety stock, lead-time demand and recommended inventory from adjusted demand.

    Stock on hand is not subtracted; the recommendation is a level, not an order.
    """
    cols = set(df.columns)
    demand = F.col("adjusted_demand")
    if "high_volatility" in cols:
        pct = F.lit(rules.safety_stock_pct) + F.col("high_volatility") * F.lit(rules.high_volatility_extra)
    else:
        pct = F.lit(rules.safety_stock_pct)
    if "effective_lead_time" in cols:
        lead = F.col("effective_lead_time")
    elif "lead_time_days" in cols:
        lead = F.col("lead_time_days")
    else:
        lead = F.lit(1.0)
    ltd = demand * lead
    if "tariff_risk_flag" in cols:
        ltd = ltd * _factor(F.col("tariff_risk_flag") == 1, F.lit(1.0) + F.lit(rules.tariff_risk_buffer))
    safety = demand * pct
    total = demand + safety + ltd
    return df.withColumns(
        {
            "safety_stock": safety,
            "lead_time_demand": ltd,
            "recommended_inventory": F.greatest(total, F.lit(0.0)),
        }
    )
