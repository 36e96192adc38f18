"""Dashboard reports over scored rows.

Each report is an aggregate that Spark computes with partial (map-side)
aggregation; only the small result reaches the caller.  Reports take input
already scoped by ``filter_scope`` and a demand measure from
``resolve_demand``.  Those that sum, count or average also take rows of the
daily rollup (see ``rollup``), which they know by its column ``rows``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shelfcast.functions.text import contains_any, truthy
from shelfcast.session import work_dir
from shelfcast.sources.schemas import MONTH_COL

DEMAND_PREFERENCE = ["adjusted_demand", "predicted_units", "units_sold"]


def filter_scope(
    df: DataFrame,
    city: str | None = None,
    store_id: int | None = None,
    product_id: int | None = None,
    date_range: tuple[dt.date | str, dt.date | str] | None = None,
) -> DataFrame:
    """Keep rows meeting every given filter; a filter on an absent column is ignored.

    City is compared as exact text; the date range is inclusive and drops
    null dates.  Of a table partitioned by month, only the months of the range
    are read.
    """
    cond = F.lit(True)
    if city is not None and "city" in df.columns:
        cond = cond & (F.col("city") == F.lit(city))
    if store_id is not None and "store_id" in df.columns:
        cond = cond & (F.col("store_id") == F.lit(store_id))
    if product_id is not None and "product_id" in df.columns:
        cond = cond & (F.col("product_id") == F.lit(product_id))
    if date_range is not None and "date" in df.columns:
        lo, hi = (F.lit(d).cast("date") for d in date_range)
        cond = cond & F.col("date").between(lo, hi)
        if MONTH_COL in df.columns:
            # A filter of its own: only then does it reach the listing of partitions.
            df = df.filter(F.col(MONTH_COL).between(F.trunc(lo, "month"), hi))
    return df.filter(F.coalesce(cond, F.lit(False)))


def demand_column(df: DataFrame, preference: list[str] | None = None) -> str:
    """The demand measure by column presence: adjusted demand, predicted units, units sold."""
    for c in preference or DEMAND_PREFERENCE:
        if c in df.columns:
            return c
    return df.columns[-1]


def resolve_demand(df: DataFrame, alias: str = "f") -> DataFrame:
    """``df`` with the chosen demand measure as a double column ``f``."""
    return df.withColumn(alias, F.col(demand_column(df)).cast("double"))


def _rows(df: DataFrame, where: Column | None = None) -> Column:
    """How many scored rows ``df`` stands for, all or those that meet ``where``."""
    if "rows" in df.columns:
        counted = F.col("rows") if where is None else F.when(where, F.col("rows"))
        return F.coalesce(F.sum(counted), F.lit(0))
    return F.count(F.lit(1)) if where is None else F.count_if(where)


def _mean_demand(df: DataFrame) -> Column:
    """The mean demand over the scored rows that ``df`` stands for."""
    f = F.col(demand_column(df)).cast("double")
    return F.try_divide(F.sum(f), F.sum("demand_rows")) if "demand_rows" in df.columns else F.avg(f)


def _last_date(df: DataFrame):
    """The latest non-null date, as a scalar subquery evaluated once."""
    return df.select(F.max("date")).scalar()


def overview_kpis(df: DataFrame, last=None) -> DataFrame:
    """Distinct stores and products, units over the last 31 dates, demand over the last 8.

    ``last`` is the latest date (a value or scalar column); by default it is
    taken from ``df``.  A caller that knows a cheaper source of the same date
    (the raw sales table under a scored run) passes it.  Sums are truncated
    toward zero.  Without a date column both sums cover every row.
    """
    f = F.col(demand_column(df)).cast("double")
    if "date" in df.columns:
        last = _last_date(df) if last is None else last
        in30 = F.col("date") >= F.date_sub(last, 30)
        in7 = F.col("date") >= F.date_sub(last, 7)
        units = F.sum(F.when(in30, F.col("units_sold")))
        demand = F.sum(F.when(in7, f))
    else:
        units = F.sum("units_sold")
        demand = F.sum(f)
    return df.agg(
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("product_id").alias("products"),
        F.coalesce(units, F.lit(0)).cast("long").alias("units_30d"),
        F.coalesce(demand, F.lit(0.0)).cast("long").alias("demand_7d"),
    )


def overview_risk_counts(alerts: DataFrame, factor: float = 1.5) -> DataFrame:
    """Rows whose demand exceeds stock, and rows whose stock exceeds ``factor`` x demand.

    A rollup has these counts already, for the factor it was built with.
    """
    if "short_rows" in alerts.columns:
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        return alerts.agg(total("short_rows").alias("stockout_rows"), total("ample_rows").alias("overstock_rows"))
    f = F.col(demand_column(alerts)).cast("double")
    inv = F.col("inventory_on_hand").cast("double")
    return alerts.agg(
        F.count_if(f > inv).alias("stockout_rows"),
        F.count_if(inv > F.lit(factor) * f).alias("overstock_rows"),
    )


def recent_demand_trend(df: DataFrame, days: int = 30, last=None) -> DataFrame:
    """Total demand per date over the last ``days`` days (dates with rows only)."""
    f = F.col(demand_column(df)).cast("double")
    last = _last_date(df) if last is None else last
    return (
        df.filter(F.col("date") >= F.date_sub(last, days))
        .groupBy("date")
        .agg(F.sum(f).alias("demand"))
        .orderBy("date")
    )


def daily_demand_history(df: DataFrame) -> DataFrame:
    """Total demand (and units sold) per non-null date, ascending."""
    f = F.col(demand_column(df)).cast("double")
    aggs = [F.sum(f).alias("demand")]
    if "units_sold" in df.columns:
        aggs.append(F.sum("units_sold").alias("units_sold"))
    return df.filter(F.col("date").isNotNull()).groupBy("date").agg(*aggs).orderBy("date")


def alert_kinds(alerts: DataFrame) -> DataFrame:
    """Alerts with ``alert_type`` Stockout / Overstock by truthy risk text (others dropped).

    Stockout falls back to ``stockout_flag`` when there is no
    ``stockout_risk`` column; a stockout is never also counted as overstock.
    """
    if "stockout_risk" in alerts.columns:
        stock = truthy(F.col("stockout_risk"))
    elif "stockout_flag" in alerts.columns:
        stock = F.coalesce(F.lower(F.trim(F.col("stockout_flag").cast("string"))).isin("1", "true"), F.lit(False))
    else:
        stock = F.lit(False)
    over = truthy(F.col("overstock_risk")) if "overstock_risk" in alerts.columns else F.lit(False)
    kind = F.when(stock, F.lit("Stockout")).when(over, F.lit("Overstock"))
    return alerts.withColumn("alert_type", kind).filter(F.col("alert_type").isNotNull())


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Stockout and overstock alert counts and the number of distinct cities affected."""
    k = alert_kinds(alerts)
    return k.agg(
        _rows(k, F.col("alert_type") == "Stockout").alias("stockouts"),
        _rows(k, F.col("alert_type") == "Overstock").alias("overstocks"),
        F.countDistinct("city").alias("cities"),
    )


def alerts_by_city(alerts: DataFrame) -> DataFrame:
    """Alert counts per (city, alert type), in one pass over the alerts."""
    return alert_kinds(alerts).groupBy("city", "alert_type").agg(_rows(alerts).alias("alerts"))


PROMO_WORDS = ["promo", "discount", "sale", "offer", "bogo", "coupon", "deal"]
EVENT_WORDS = ["festival", "event", "wedding", "diwali", "holiday"]


def infer_promo_event_flags(df: DataFrame) -> DataFrame:
    """Fill in ``promo_flag`` and ``event_flag`` when a report source lacks them.

    Promotion: the first present of ``discount_pct > 0``, ``promo_type`` not
    null, ``display_flag``, promotion words in ``reason_flags``,
    ``is_weekend``; else 0.  Event: event words in ``reason_flags``.
    """
    cols = set(df.columns)
    text = F.col("reason_flags") if "reason_flags" in cols else F.lit(None).cast("string")
    if "promo_flag" not in cols:
        if "discount_pct" in cols:
            promo = F.coalesce(F.col("discount_pct").cast("string").try_cast("double") > 0, F.lit(False))
        elif "promo_type" in cols:
            promo = F.col("promo_type").isNotNull()
        elif "display_flag" in cols:
            promo = truthy(F.col("display_flag"))
        elif "reason_flags" in cols:
            promo = contains_any(text, PROMO_WORDS)
        elif "is_weekend" in cols:
            promo = F.coalesce(F.col("is_weekend").cast("string").try_cast("double") == 1, F.lit(False))
        else:
            promo = F.lit(False)
        df = df.withColumn("promo_flag", promo.cast("int"))
    if "event_flag" not in cols:
        df = df.withColumn("event_flag", contains_any(text, EVENT_WORDS).cast("int"))
    return df


def average_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(_mean_demand(df).alias("avg_demand"), _rows(df).alias("rows")).orderBy(key)


def promotion_effect(df: DataFrame) -> DataFrame:
    """Average demand with and without a promotion."""
    return average_by(df, "promo_flag")


def event_effect(df: DataFrame) -> DataFrame:
    """Average demand on days with and without a local event."""
    return average_by(df, "event_flag")


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_profile(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Average demand per weekday: always seven rows from Monday, null for empty days."""
    per_day = df.filter(F.col("date").isNotNull()).groupBy(F.weekday("date").alias("day_index")).agg(
        _mean_demand(df).alias("avg_demand")
    )
    spine = spark.createDataFrame(list(enumerate(WEEKDAYS)), "day_index int, day_name string")
    return spine.join(F.broadcast(per_day.withColumn("day_index", F.col("day_index").cast("int"))), "day_index", "left").select(
        "day_index", "day_name", "avg_demand"
    ).orderBy("day_index")


SEASON_MONTHS = [11, 12, 1, 2]


def season_comparison(df: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Average demand in the season months against the rest; empty unless both sides have rows."""
    season = F.when(F.month("date").isin(months or SEASON_MONTHS), F.lit("in_season")).otherwise(
        F.lit("off_season")
    )
    per = (
        df.filter(F.col("date").isNotNull())
        .groupBy(season.alias("season"))
        .agg(_mean_demand(df).alias("avg_demand"), _rows(df).alias("rows"))
    )
    # A window over the (at most two) result rows tells whether both seasons
    # have data without running the input a second time.
    sides = F.count(F.lit(1)).over(Window.partitionBy())
    return per.withColumn("_sides", sides).filter(F.col("_sides") == 2).drop("_sides").orderBy("season")


def top_products(df: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the highest average demand, ties to the smaller id."""
    per = df.groupBy("product_id").agg(_mean_demand(df).alias("avg_demand"))
    top = per.orderBy(F.col("avg_demand").desc_nulls_last(), F.col("product_id")).limit(k)
    rank = Window.orderBy(F.col("avg_demand").desc_nulls_last(), F.col("product_id"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "product_id", "avg_demand")


ALERT_DETAIL_COLUMNS = [
    "date",
    "city",
    "store_id",
    "product_id",
    "inventory_on_hand",
    "adjusted_demand",
    "recommended_inventory",
    "reason_flags",
]
def alert_order() -> list:
    """Alert listing order: date (nulls last), store, product, then larger demand first."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("store_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("adjusted_demand").desc_nulls_last(),
    ]


def _first_n_per_type(kinds: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """First ``n`` rows of each alert type: a per-partition top-n then a window over the few survivors.

    ``row_number`` partitioned by type with a limit filter is planned as a
    window group limit, so each task keeps at most ``n`` rows per type
    before the shuffle.
    """
    tie = [F.col(c).asc_nulls_last() for c in cols if c not in ("date", "store_id", "product_id", "adjusted_demand")]
    w = Window.partitionBy("alert_type").orderBy(*alert_order(), *tie)
    return kinds.select("alert_type", *cols, F.row_number().over(w).alias("position")).filter(
        F.col("position") <= n
    )


def alert_details(alerts: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` stockout and first ``n`` overstock alerts, ten columns each."""
    top = _first_n_per_type(alert_kinds(alerts), n, ALERT_DETAIL_COLUMNS)
    return top.select(
        "alert_type", F.col("position").cast("int").alias("position"), *ALERT_DETAIL_COLUMNS
    ).orderBy("alert_type", "position")


def is_critical(alerts: DataFrame) -> DataFrame:
    """Alerts whose risk text names a stockout (any case).

    Sources without ``risk_level`` / ``alert_type`` are matched on
    ``risk_severity``.
    """
    for c in ("risk_level", "alert_type", "risk_severity"):
        if c in alerts.columns:
            return alerts.filter(F.coalesce(F.lower(F.col(c)).contains("stockout"), F.lit(False)))
    return alerts


def digest_of(crit: DataFrame, top: int = 20, total: Column | None = None) -> DataFrame:
    """Digest rows of already-critical alerts: the first ``top`` with position, total and overflow.

    ``total`` is their number where a smaller table knows it (a scalar column);
    otherwise ``crit`` is counted.
    """
    total = crit.select(F.count(F.lit(1))).scalar() if total is None else total
    cols = ["product_id", "store_id", "city", "inventory_on_hand", "adjusted_demand", "reason_flags"]
    tie = [F.col(c).asc_nulls_last() for c in ("city", "inventory_on_hand", "reason_flags")]
    first = crit.orderBy(*alert_order(), *tie).limit(top)
    w = Window.orderBy(*alert_order(), *tie)
    return first.select(
        F.row_number().over(w).cast("int").alias("position"),
        *cols,
        total.cast("long").alias("total"),
        F.greatest(total - F.lit(top), F.lit(0)).cast("long").alias("overflow"),
    )


def critical_alert_digest(alerts: DataFrame, top: int = 20, total: Column | None = None) -> DataFrame:
    """Total critical stockout alerts, the first ``top`` in detail, and the overflow count.

    With a known ``total`` the alerts are read once and only ``top`` rows of each
    task are kept.  Without it the critical rows are checkpointed, so that the plan
    behind ``alerts`` does not run a second time to count them.
    """
    cols = ["date", "store_id", "product_id", "city", "inventory_on_hand", "adjusted_demand", "reason_flags"]
    crit = is_critical(alerts).select(*cols)
    if total is None:
        work_dir(alerts.sparkSession)
        crit = crit.checkpoint(eager=True)
    return digest_of(crit, top, total)


def read_report_source(
    spark: SparkSession, paths: list[str], wanted: list[str], fmt: str = "parquet", **scope
) -> DataFrame | None:
    """The first output in ``paths`` that has at least one row, with the wanted columns it has.

    ``date`` is parsed to a date (unparseable values null).  ``scope`` is passed
    to ``filter_scope``.  ``None`` when no source has rows.
    """
    for path in paths:
        try:
            reader = spark.read.option("header", True) if fmt == "csv" else spark.read
            df = reader.format(fmt).load(path)
        except AnalysisException:
            continue
        if df.isEmpty():
            continue
        cols = [c for c in wanted if c in df.columns]
        out = (filter_scope(df, **scope) if scope else df).select(*cols)
        if "date" in cols:
            out = out.withColumn("date", F.try_to_date(F.col("date").cast("string")))
        return out
    return None

