"""Dashboard report jobs over a stand-in scoring run, each ``(spark, root) -> DataFrame``.

Reports of sums, counts and means read the daily rollup, which is written once
for a state of the input files.  Reports that list rows read the scored rows as a
lazy plan: Catalyst prunes the run down to the columns a report needs and pushes
its filters as far as the joins allow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import joins, reports, rollup
from shelfcast.operators import model as model_ops
from shelfcast.plans.scoring_jobs import (
    alert_rows,
    dashboard_rows,
    forecast_rows,
    run_folder,
    scored_rows,
    write_forecast_outputs,
)
from shelfcast.session import run_once
from shelfcast.sources.schemas import DASHBOARD_COLUMNS, KEY
from shelfcast.sources.tables import load_catalog, read_table

# Default scope of the report-scope job: the first quarter of 2024.
SCOPE_START = dt.date(2024, 1, 1)
SCOPE_END = dt.date(2024, 3, 31)

# Fixed-size sample the dashboard's insight page averages over.
INSIGHT_SAMPLE_ROWS = 50_000


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily rollup of the present input files, written by the first report that asks for it."""
    path = run_folder(spark, root, "daily_rollup")
    run_once(spark, path, lambda: rollup.daily_rollup(scored_rows(spark, root)).write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def _days(spark: SparkSession, root: str) -> DataFrame:
    return _rollup(spark, root).filter("level = 'day'")


def _alert_days(spark: SparkSession, root: str) -> DataFrame:
    return _days(spark, root).filter("stockout_risk OR overstock_risk")


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stores and products, units over the last 30 days, demand over the last 7."""
    return reports.overview_kpis(_rollup(spark, root))


def overview_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert rows whose demand exceeds stock, and those with stock above 1.5 x demand."""
    return reports.overview_risk_counts(_alert_days(spark, root))


def recent_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total demand per day over the last 30 days."""
    return reports.recent_demand_trend(_days(spark, root), 30)


def daily_demand_history(spark: SparkSession, root: str) -> DataFrame:
    """Total adjusted demand and units sold per day."""
    return reports.daily_demand_history(_days(spark, root))


def alert_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Stockout and overstock alert counts and the cities they touch."""
    return reports.alert_breakdown(_alert_days(spark, root))


def alerts_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Stockout and overstock alerts per city."""
    return reports.alerts_by_city(_alert_days(spark, root))


def infer_promo_event_flags(spark: SparkSession, root: str) -> DataFrame:
    """Promotion and event flags recovered for the forecast table, which lacks them."""
    return reports.infer_promo_event_flags(forecast_rows(spark, root)).select(*KEY, "promo_flag", "event_flag")


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    """Average adjusted demand with and without a promotion (all rows)."""
    return reports.promotion_effect(_days(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average adjusted demand per weekday, seven rows from Monday."""
    return reports.weekday_profile(spark, _days(spark, root))


def event_effect(spark: SparkSession, root: str) -> DataFrame:
    """Average adjusted demand with and without a local event (all rows)."""
    return reports.event_effect(_days(spark, root))


def season_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Average adjusted demand in November-February against the rest of the year."""
    return reports.season_comparison(_days(spark, root))


def top_products_by_demand(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen products with the highest average adjusted demand."""
    return reports.top_products(_rollup(spark, root).filter("level = 'product'"), 15)


def alert_details(spark: SparkSession, root: str) -> DataFrame:
    """The first 200 stockout and first 200 overstock alerts."""
    return reports.alert_details(alert_rows(spark, root), 200)


def critical_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Critical stockout alerts: total, the first twenty, and the overflow."""
    stockouts = _days(spark, root).filter("stockout_risk")
    total = stockouts.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    return reports.critical_alert_digest(alert_rows(spark, root), 20, total)


def _most_frequent(df: DataFrame, col: str):
    """The most frequent non-null value of ``col`` (ties to the smaller), as a scalar subquery."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col))
        .limit(1)
        .select(col)
        .scalar()
    )


def filter_report_scope(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows with city, scoped to the busiest city, the busiest product and 2024 Q1."""
    t = load_catalog(spark, root, names=["sales_history", "stores"])
    rows = joins.join_store_city(t["sales_history"].drop("_ord"), t["stores"])
    city = _most_frequent(rows, "city")
    product = _most_frequent(rows, "product_id")
    scoped = rows.filter(
        (F.col("city") == city)
        & (F.col("product_id") == product)
        & F.col("date").between(F.lit(SCOPE_START), F.lit(SCOPE_END))
    )
    return scoped.select(
        *KEY, "units_sold", "sell_price", "inventory_on_hand", "stockout_flag", "city"
    )


def resolve_demand_measure(spark: SparkSession, root: str) -> DataFrame:
    """The demand measure each report source yields: dashboard, predictions only, raw sales."""
    dash = dashboard_rows(spark, root)
    sources = {
        "dashboard": dash,
        "predicted_only": dash.select(*KEY, "predicted_units"),
        "sales": read_table(spark, root, "sales_history"),
    }
    parts = [
        reports.resolve_demand(df).select(F.lit(name).alias("source"), *KEY, "f")
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_report_source(spark: SparkSession, root: str) -> DataFrame:
    """Run the stand-in scoring, then read the first non-empty of its forecast and dashboard outputs."""
    write_forecast_outputs(spark, root)
    base = run_folder(spark, root, "stand_in_run")
    wanted = [
        "date",
        "city",
        "store_id",
        "product_id",
        "units_sold",
        "predicted_units",
        "adjusted_demand",
        "reason_flags",
    ]
    out = reports.read_report_source(spark, [f"{base}/forecast", f"{base}/dashboard"], wanted)
    if out is None:
        return spark.createDataFrame([], "date date")
    return out


def sampled_business_insights(spark: SparkSession, root: str) -> DataFrame:
    """Promotion, weekday and event averages on a fixed-size, seeded sample of scored rows.

    The dashboard averages a 50,000-row sample to stay responsive; the
    sample is drawn reproducibly by hashing each row with the seed, so the
    figures do not move with partitioning.  One row per (insight, group).
    """
    scored = scored_rows(spark, root).select(*DASHBOARD_COLUMNS, "event_flag")
    hashed = scored.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in scored.columns]))
    sample = model_ops.sample_rows(hashed, INSIGHT_SAMPLE_ROWS, 42).drop("_row_hash")
    sample = reports.infer_promo_event_flags(sample).cache()
    promo = reports.promotion_effect(sample).select(
        F.lit("promotion").alias("insight"), F.col("promo_flag").cast("string").alias("group"), "avg_demand", "rows"
    )
    event = reports.event_effect(sample).select(
        F.lit("event").alias("insight"), F.col("event_flag").cast("string").alias("group"), "avg_demand", "rows"
    )
    wd = sample.filter(F.col("date").isNotNull()).groupBy(F.date_format("date", "EEEE").alias("group")).agg(
        F.avg("adjusted_demand").alias("avg_demand"), F.count(F.lit(1)).alias("rows")
    )
    weekday = wd.select(F.lit("weekday").alias("insight"), "group", "avg_demand", "rows")
    return promo.unionByName(event).unionByName(weekday)
