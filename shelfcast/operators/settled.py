"""Sales settled to one record per day, store and product, and figures that count each sale once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_RULES, RuleConfig
from shelfcast.operators.dedup import first_per_key, latest_per_key
from shelfcast.operators.explain import classify_risk
from shelfcast.operators.rules import inventory_recommendation
from shelfcast.sources.schemas import KEY, PAIR
from shelfcast.sources.tables import ORDER_COL


def settle_sales(sales: DataFrame) -> DataFrame:
    """The last delivered record of every dated key, values unchanged.

    A later delivery corrects an earlier one as a whole: its nulls stay null.
    Rows without a date belong to no day and are left out.  Few keys are delivered
    twice, so the rows are dealt out by key before they are compared: a task that reads
    a large file holds none of it.
    """
    columns = [c for c in sales.columns if c != ORDER_COL]
    dated = sales.filter(F.col("date").isNotNull()).repartition(*KEY)
    return latest_per_key(dated, KEY, F.col(ORDER_COL), [c for c in columns if c not in KEY]).select(*columns)


def current_rows(sales: DataFrame) -> DataFrame:
    """The current record of every store and product: latest date, then last delivered."""
    dated = sales.filter(F.col("date").isNotNull())
    order = F.struct("date", ORDER_COL)
    return latest_per_key(dated, PAIR, order, [c for c in sales.columns if c not in PAIR]).select(*sales.columns)


def reviewed_rows(sales: DataFrame, accepted: DataFrame) -> DataFrame:
    """The last delivered sales row of every key that has an accepted review."""
    rows = sales.join(accepted.select(*KEY), KEY, "left_semi")
    return latest_per_key(rows, KEY, F.col(ORDER_COL), [c for c in sales.columns if c not in KEY]).select(*sales.columns)


def stockout_rates(settled: DataFrame) -> DataFrame:
    """Per store and month the share of sales days flagged as stockouts, ranked within the month."""
    days = settled.groupBy("store_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales_days"), F.count_if(F.col("stockout_flag") == 1).alias("stockout_days")
    )
    worst_first = Window.partitionBy("month").orderBy(F.col("stockout_rate").desc())
    rated = days.withColumn("stockout_rate", F.col("stockout_days") / F.col("sales_days"))
    return rated.withColumn("stockout_rank", F.rank().over(worst_first))


def campaign_uplift(settled: DataFrame, promotions: DataFrame) -> DataFrame:
    """Units sold under each campaign against what its products normally sell in the same stores.

    Normal are the mean units of a store and product on days without a promotion.
    Pairs that were always promoted have none and are not compared.  Campaign names
    match without regard to case and outer spaces.
    """
    name = F.lower(F.trim("campaign_name"))
    first = first_per_key(promotions, KEY, ["campaign_name"]).select(
        *KEY, F.coalesce(F.nullif(name, F.lit("")), F.lit("unknown")).alias("campaign")
    )
    rows = settled.filter(F.col("units_sold").isNotNull()).select(*KEY, "units_sold").join(first, KEY, "left")
    normal = rows.filter(F.col("campaign").isNull()).groupBy(*PAIR).agg(F.avg("units_sold").alias("normal"))
    promoted = rows.filter(F.col("campaign").isNotNull()).join(normal, PAIR, "left")
    compared = F.col("normal").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(compared, F.col(c))), F.lit(0))
    sums = promoted.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("promoted_rows"),
        F.count_if(compared).alias("compared_rows"),
        total("units_sold").alias("units"),
        total("normal").cast("double").alias("expected_units"),
    )
    uplift = F.lit(100.0) * (F.try_divide(F.col("units"), F.col("expected_units")) - F.lit(1.0))
    return sums.withColumn("uplift_pct", F.when(F.col("expected_units") > 0, uplift))


def reviewer_value(accepted: DataFrame, settled: DataFrame) -> DataFrame:
    """Per reviewer, how far the forecast and the reviewer's own figure were from the units really sold.

    Approvals leave the figure as it is, so only edits count.
    """
    edits = accepted.filter(F.col("status") == "edited").select(*KEY, "reviewed_by", "predicted_units", "adjusted_units")
    actual = settled.select(*KEY, F.col("units_sold").cast("double").alias("actual"))
    model = F.abs(F.col("predicted_units") - F.col("actual"))
    reviewer = F.abs(F.col("adjusted_units") - F.col("actual"))
    both = model.isNotNull() & reviewer.isNotNull()
    return edits.join(actual, KEY, "left").groupBy("reviewed_by").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(both).alias("compared_edits"),
        F.avg(F.when(both, model)).alias("model_mae"),
        F.avg(F.when(both, reviewer)).alias("reviewer_mae"),
        F.count_if(both & (reviewer < model)).alias("improved_edits"),
        F.count_if(both & (reviewer > model)).alias("worsened_edits"),
    )


def replenishment_orders(current: DataFrame) -> DataFrame:
    """What each store needs of each product to reach its recommended inventory, from current scored rows."""
    missing = F.col("recommended_inventory") - F.coalesce(F.col("inventory_on_hand"), F.lit(0))
    return current.select(
        *PAIR, "city", F.col("date").alias("stock_date"), "inventory_on_hand", "recommended_inventory", missing.alias("order_units")
    ).filter("order_units > 0")


def stock_plan(rows: DataFrame, accepted: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Inventory levels and stock risk from the demand that a reviewer let stand or set.

    The reviewer's figure is final: no uplift rule or reviewer bias moves it.
    Without one, the reviewed forecast counts; reviews with neither are left out.
    """
    demand = F.coalesce("adjusted_units", "predicted_units")
    final = accepted.filter(demand.isNotNull()).select(*KEY, "status", F.greatest(demand, F.lit(0.0)).alias("adjusted_demand"))
    planned = classify_risk(inventory_recommendation(rows.join(final, KEY), rules), rules)
    return planned.select(
        *KEY, "city", "status", F.col("adjusted_demand").alias("final_demand"), "safety_stock", "lead_time_demand",
        "recommended_inventory", "inventory_on_hand", "stockout_risk", "overstock_risk",
    )


def stock_transfers(current: DataFrame) -> DataFrame:
    """Spare stock moved to stores that lack it, product by product, from current scored rows.

    The spare units of a product are laid end to end in order of store, and so are
    the needed ones.  Where a sender's stretch overlaps a receiver's, that many
    units move.  A stretch of either kind ends only once, so few loads are split.
    """
    gap = F.coalesce(F.col("inventory_on_hand"), F.lit(0)) - F.col("recommended_inventory")
    side = Window.partitionBy("product_id", F.col("gap") > 0).orderBy("store_id").rowsBetween(Window.unboundedPreceding, -1)
    product = Window.partitionBy("product_id")
    total = lambda sign: F.coalesce(F.sum(F.when(F.col("gap") * sign > 0, F.abs("gap"))).over(product), F.lit(0.0))
    store = F.struct("store_id", F.abs("gap").alias("units"))
    starts = current.select(*PAIR, gap.alias("gap")).filter("gap <> 0").select(
        "product_id",
        "store_id",
        F.coalesce(F.sum(F.abs("gap")).over(side), F.lit(0.0)).alias("start"),
        F.least(total(1), total(-1)).alias("moved"),
        F.when(F.col("gap") > 0, store).alias("sender"),
        F.when(F.col("gap") < 0, store).alias("receiver"),
    )
    along = Window.partitionBy("product_id").orderBy("start", F.col("sender").isNull(), "store_id")
    end = F.least(F.coalesce(F.lead("start").over(along), F.col("moved")), F.col("moved"))
    return starts.select(
        "product_id",
        F.last("sender", ignorenulls=True).over(along).alias("sender"),
        F.last("receiver", ignorenulls=True).over(along).alias("receiver"),
        (end - F.col("start")).alias("transfer_units"),
    ).filter("transfer_units > 0").select(
        "product_id",
        F.col("sender.store_id").alias("from_store_id"),
        F.col("receiver.store_id").alias("to_store_id"),
        F.col("sender.units").alias("spare_units"),
        F.col("receiver.units").alias("needed_units"),
        "transfer_units",
    )


def run_down(current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each pair's current stock less its forecast units, day by day, and the day it runs out.

    Nothing is delivered meanwhile; stock below 0 is the shortage.
    """
    stock = current.select(*PAIR, F.col("date").alias("stock_date"), F.coalesce("inventory_on_hand", F.lit(0)).cast("long").alias("inventory_on_hand"))
    so_far = Window.partitionBy(*PAIR).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = forecast.join(stock, PAIR).withColumn("stock_left", F.col("inventory_on_hand") - F.sum("predicted_units").over(so_far))
    empty = F.min(F.when(F.col("stock_left") < 0, F.col("date"))).over(Window.partitionBy(*PAIR))
    return left.select(*PAIR, "date", "stock_date", "inventory_on_hand", "predicted_units", "stock_left", empty.alias("runout_date"))
