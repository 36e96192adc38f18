"""Scoring a panel: prediction, rules, inventory, feedback, explanation, risk, outputs.

``score_panel`` is one lazy plan from the wide feature rows to the fully
scored rows.  ``write_outputs`` writes the full table once and derives the
dashboard, forecast and alerts tables from the written copy, so the scoring
plan runs once per run and later steps never depend on its lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.operators import explain, feedback, reviews, rules as rules_ops
from shelfcast.plans.panel import add_feature_columns, build_daily_panel
from shelfcast.sources.schemas import DASHBOARD_COLUMNS, FORECAST_COLUMNS, MONTH_COL, PAIR


def stand_in_prediction(df: DataFrame) -> DataFrame:
    """A deterministic stand-in for the model: ``max(0, units x ((day + store + product) mod 9) / 4)``.

    Null units or a null date give 0.  It lets every step after the model be
    checked exactly without a fitted model.
    """
    m = F.pmod(F.dayofmonth("date").cast("long") + F.col("store_id") + F.col("product_id"), F.lit(9))
    raw = F.col("units_sold").cast("double") * (m.cast("double") / F.lit(4.0))
    return df.withColumn("predicted_units", F.coalesce(F.greatest(raw, F.lit(0.0)), F.lit(0.0)))


def wide_rows(
    tables: dict,
    rules: RuleConfig = DEFAULT_RULES,
    discount_unit: str = "auto",
    sides: dict[str, DataFrame] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Panel rows with every derived feature column, ready for a prediction."""
    return add_feature_columns(build_daily_panel(tables, rules, discount_unit, sides=sides, placed=placed), rules)


def bias_from_log(review_log: DataFrame | None) -> DataFrame | None:
    """Per-pair reviewer bias from the review log (latest decision per key, accepted exactly)."""
    if review_log is None:
        return None
    corrections = feedback.review_corrections(reviews.latest_reviews(review_log))
    return feedback.reviewer_bias(corrections)


def adjust_and_size(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Business rules then inventory sizing (before reviewer feedback)."""
    return rules_ops.inventory_recommendation(rules_ops.demand_adjustments(df, rules), rules)


def score_panel(
    predicted: DataFrame,
    bias: DataFrame | None,
    rules: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Rows with ``predicted_units`` to fully scored rows.

    Order: demand rules, inventory sizing, reviewer feedback (which moves
    ``adjusted_demand`` only), reason labels, risk classes.
    """
    df = adjust_and_size(predicted, rules)
    df = feedback.apply_feedback(df, bias)
    df = explain.reason_flags(df, rules)
    return explain.classify_risk(df, rules)


def dashboard(scored: DataFrame) -> DataFrame:
    return scored.select(*DASHBOARD_COLUMNS)


def forecast(scored: DataFrame) -> DataFrame:
    return scored.select(*FORECAST_COLUMNS)


def stand_in_scored(
    tables: dict, rules: RuleConfig = DEFAULT_RULES, discount_unit: str = "auto", placed: bool = False
) -> DataFrame:
    """Every sales row scored with the stand-in prediction and the current reviews.

    ``placed`` tables lie in buckets of store and product already.
    """
    predicted = stand_in_prediction(wide_rows(tables, rules, discount_unit, placed=placed))
    return score_panel(predicted, bias_from_log(tables.get("reviewer_edits")), rules)


READ_TOGETHER = 16  # small stretches of a written table


def in_large_parts(df: DataFrame) -> DataFrame:
    """``df`` in fewer, larger parts, at least one for each core; no rows are shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, df.rdd.getNumPartitions() // READ_TOGETHER))


OUTPUT_TABLES = ("full", "dashboard", "forecast", "alerts", "summary")

log = logging.getLogger(__name__)


def write_outputs(spark: SparkSession, scored: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write the full, dashboard, forecast and alerts tables, replacing any earlier run.

    The full table is written from the scoring plan, the dashboard table is a
    projection of it, and the forecast and alerts tables come from the written
    dashboard.  No rows are shuffled for them: each task sorts a large part of the
    written table by month, so that files stay few.  All three are partitioned
    by ``sales_month``, so a report over a date range reads the months it touches
    (see ``reports.filter_scope``).  Every table is written with its schema even
    when it has no rows.  A one-row run summary (rows, stockout risks, overstock
    risks) is written beside them and logged.  The returned tables have their
    documented columns only.
    """
    base = out_dir.rstrip("/")

    def _write(df: DataFrame, name: str, by_month: bool = False) -> DataFrame:
        path = f"{base}/{name}"
        columns = df.columns
        if by_month:
            df = df.withColumn(MONTH_COL, F.trunc("date", "month"))
        if by_month and not df.isEmpty():  # without rows there would be no file to carry the schema
            # Neighbours of one store and product repeat most values, so they take little space.
            writer = in_large_parts(df).sortWithinPartitions(MONTH_COL, *PAIR).write.partitionBy(MONTH_COL)
        else:
            writer = df.write
        writer = writer.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            written = spark.read.option("header", True).schema(df.schema).csv(path)
        else:
            writer.parquet(path, compression="zstd")
            written = spark.read.schema(df.schema).parquet(path)
        return written.select(*columns)

    full = _write(scored, "full")
    out = {"full": full}
    out["dashboard"] = _write(dashboard(full), "dashboard", by_month=True)
    out["forecast"] = _write(forecast(out["dashboard"]), "forecast", by_month=True)
    out["alerts"] = _write(explain.select_alerts(out["dashboard"]), "alerts", by_month=True)
    out["summary"] = _write(run_summary(out["dashboard"]), "summary")
    summary = out["summary"].first()
    log.info(
        "run written to %s: %d rows, %d stockout risks, %d overstock risks",
        base, summary["rows"], summary["stockout_risks"], summary["overstock_risks"],
    )
    return out


def run_summary(dashboard_rows: DataFrame) -> DataFrame:
    """Scored rows, stockout risks and overstock risks of a run."""
    return dashboard_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stockout_risk")).alias("stockout_risks"),
        F.count_if(F.col("overstock_risk")).alias("overstock_risks"),
    )
