"""Parsing, unit normalisation, null filling and numeric coercion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import DEFAULT_RULES, RuleConfig

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Descriptive text columns of the panel that never enter the model.
DESCRIPTIVE_COLUMNS = ["city", "event_name", "weather_condition", "promo_type"]


def parse_iso_date(col: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else (or an impossible day) null."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def coerce_event_dates(events: DataFrame) -> DataFrame:
    """The events calendar with its text ``date`` parsed; no row is dropped."""
    return events.withColumn("date", parse_iso_date(F.col("date").cast("string")))


def discount_scale(
    df: DataFrame, unit: str | Column = "auto", fraction_max: float = DEFAULT_RULES.discount_fraction_max
) -> Column:
    """The factor that brings ``discount_pct`` to percent points.

    ``fraction`` multiplies by 100 and ``percent`` leaves values alone.
    ``auto`` decides once over every row of ``df``: if the largest non-null
    discount is at most 1.5 the values are fractions.  The decision is a
    scalar subquery, evaluated once for the whole input, never per batch.  A
    boolean column given as ``unit`` tells whether the values are percents.
    """
    if isinstance(unit, Column):
        return F.when(unit, F.lit(1.0)).otherwise(F.lit(100.0))
    if unit == "fraction":
        return F.lit(100.0)
    if unit == "percent":
        return F.lit(1.0)
    if unit != "auto":
        raise ValueError(f"unknown discount unit {unit!r}")
    largest = df.select(F.max("discount_pct")).scalar()
    return F.when(largest <= F.lit(fraction_max), F.lit(100.0)).otherwise(F.lit(1.0))


def normalize_discount(
    df: DataFrame, unit: str | Column = "auto", rules: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Discounts in percent points and ``promo_flag`` (discount > 0, null gives 0).

    An existing ``promo_flag`` column is kept as it is.
    """
    if "discount_pct" not in df.columns:
        out = df.withColumn("discount_pct", F.lit(None).cast("double"))
    else:
        scale = discount_scale(df, unit, rules.discount_fraction_max)
        out = df.withColumn("discount_pct", F.col("discount_pct") * scale)
    if "promo_flag" not in df.columns:
        out = out.withColumn(
            "promo_flag", F.coalesce((F.col("discount_pct") > 0).cast("int"), F.lit(0))
        )
    return out


def fill_missing(df: DataFrame, skip: tuple[str, ...] = ("_ord",)) -> DataFrame:
    """Numeric nulls to 0, boolean nulls to false, text nulls to ``unknown``.

    Dates (and any other type) are left as they are.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            exprs.append(c)
        elif isinstance(f.dataType, T.NumericType):
            exprs.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            exprs.append(F.coalesce(c, F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            exprs.append(F.coalesce(c, F.lit("unknown")).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def coerce_numeric(df: DataFrame, keep: tuple[str, ...] = ("date", "store_id", "product_id")) -> DataFrame:
    """Numbers only: descriptive text dropped, booleans 1/0, text parsed or 0, nulls 0.

    The key columns in ``keep`` are passed through unchanged so that rows can
    still be joined back; every other column becomes a double.
    """
    exprs = []
    for f in df.schema.fields:
        if f.name in keep:
            exprs.append(F.col(f.name))
            continue
        if f.name in DESCRIPTIVE_COLUMNS or f.name.startswith("_"):
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            v = F.when(c, F.lit(1.0)).when(~c, F.lit(0.0))
        elif isinstance(f.dataType, T.NumericType):
            v = c.cast("double")
        elif isinstance(f.dataType, T.StringType):
            v = F.trim(c).try_cast(T.DoubleType())
        else:
            continue
        exprs.append(F.coalesce(v, F.lit(0.0)).alias(f.name))
    return df.select(*exprs)
