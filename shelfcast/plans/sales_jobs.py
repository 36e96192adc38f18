"""Jobs over settled sales and current stock, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import joins, settled
from shelfcast.plans import memo, model_jobs, review_jobs, scoring
from shelfcast.plans.scoring_jobs import run_folder
from shelfcast.session import run_once
from shelfcast.sources.tables import ORDER_COL


def _write_settled(spark: SparkSession, root: str, path: str) -> None:
    sales = memo.tables(spark, root, "sales_history")["sales_history"]
    settled.settle_sales(sales).write.mode("overwrite").parquet(f"{path}/sales")
    undated = sales.filter(F.col("date").isNull()).drop(ORDER_COL)
    undated.write.mode("overwrite").parquet(f"{path}/undated")


def reconcile_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Write one valid sales record per day, store and product; rows without a date go to quarantine."""
    path = run_folder(spark, root, "settled_sales")
    _write_settled(spark, root, path)
    return spark.read.parquet(f"{path}/sales")


def _settled(spark: SparkSession, root: str) -> DataFrame:
    """The settled sales of the present input files, written by the first job that needs them."""
    path = run_folder(spark, root, "settled_sales")
    run_once(spark, path, lambda: _write_settled(spark, root, path))
    return spark.read.parquet(f"{path}/sales")


def stockout_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by their share of stockout days, month by month."""
    return settled.stockout_rates(_settled(spark, root))


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Units sold under each promotion campaign against the normal units of the same products and stores."""
    return settled.campaign_uplift(_settled(spark, root), memo.tables(spark, root, "promotions")["promotions"])


def reviewer_forecast_value(spark: SparkSession, root: str) -> DataFrame:
    """Whether each reviewer's edits came closer to the units sold than the forecast did."""
    return settled.reviewer_value(review_jobs.accepted_reviews(spark, root), _settled(spark, root))


def _current_scored(spark: SparkSession, root: str) -> DataFrame:
    """The current sales row of every store and product, scored; its history is not."""
    tables = memo.tables(spark, root)
    sales, unit = tables["sales_history"], "auto"
    if tables["promotions"] is not None:  # decided over all sales rows, as in the full run
        unit = joins.discount_in_percent(sales, tables["promotions"])
    tables["sales_history"] = settled.current_rows(sales)
    return scoring.stand_in_scored(tables, discount_unit=unit)


def replenishment_orders(spark: SparkSession, root: str) -> DataFrame:
    """The units each store should order of each product to reach its recommended inventory."""
    return settled.replenishment_orders(_current_scored(spark, root))


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which stores should send spare stock of a product to which others before anything is ordered."""
    return settled.stock_transfers(_current_scored(spark, root))


def reviewed_stock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Recommended inventory and stock risk of the reviewed forecasts, from the reviewer's figure."""
    tables, accepted = memo.tables(spark, root), review_jobs.accepted_reviews(spark, root)
    tables["sales_history"] = settled.reviewed_rows(tables["sales_history"], accepted)
    # The unit of discounts is stated because no figure here depends on it.
    return settled.stock_plan(scoring.wide_rows(tables, discount_unit="percent"), accepted)


def next_week_stock_projection(spark: SparkSession, root: str) -> DataFrame:
    """Which shelves run empty in the coming week, by the next-week forecast."""
    sales = memo.tables(spark, root, "sales_history")["sales_history"]
    return settled.run_down(settled.current_rows(sales), model_jobs.next_week_forecast(spark, root))
