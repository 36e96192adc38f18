"""Reviewer feedback: corrections, per-pair bias and its application.

The bias table is an aggregate per (store, product) that is at most the
number of reviewed pairs; the scored rows join it on the pair key.  The
planner broadcasts it when its estimated size is under the broadcast
threshold and otherwise shuffles both sides on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.schemas import KEY, PAIR

ACCEPTED_EXACT = ["edited", "approved"]


def review_corrections(reviews: DataFrame) -> DataFrame:
    """Numeric corrections from current review decisions.

    Review logs with ``status`` and ``adjusted_units`` keep exactly
    ``edited`` / ``approved`` rows and give ``adjusted_units - predicted_units``.
    A generic score table (``value`` in 0-1) gives ``(value - 0.5) x 40``.
    """
    cols = set(reviews.columns)
    if "status" in cols and "adjusted_units" in cols:
        return reviews.filter(F.col("status").isin(ACCEPTED_EXACT)).select(
            *KEY,
            "status",
            (F.col("adjusted_units") - F.col("predicted_units")).alias("adjustment"),
        )
    if "value" in cols:
        return reviews.select(
            *[c for c in KEY if c in cols],
            F.lit(None).cast("string").alias("status"),
            ((F.col("value") - F.lit(0.5)) * F.lit(40.0)).alias("adjustment"),
        )
    raise ValueError("review table has neither a status/adjusted_units pair nor a value column")


def reviewer_bias(corrections: DataFrame) -> DataFrame:
    """``mean_adjustment`` (mean of non-null adjustments) and row count per (store, product)."""
    return corrections.groupBy(*PAIR).agg(
        F.avg("adjustment").alias("mean_adjustment"),
        F.count(F.lit(1)).alias("n_corrections"),
    )


def apply_feedback(df: DataFrame, bias: DataFrame | None, target: str = "adjusted_demand") -> DataFrame:
    """``target = max(0, target + mean_adjustment)``, a missing bias counting as 0.

    Only ``target`` changes; nothing else is recomputed from it.
    """
    if bias is None:
        return df
    joined = df.join(bias.select(*PAIR, F.col("mean_adjustment").alias("_bias")), on=PAIR, how="left")
    shifted = F.col(target) + F.coalesce(F.col("_bias"), F.lit(0.0))
    return joined.withColumn(
        target, F.when(shifted.isNull(), None).otherwise(F.greatest(shifted, F.lit(0.0)))
    ).drop("_bias")
