"""Jobs of the scoring run with the stand-in prediction, each ``(spark, root) -> DataFrame``.

The stand-in prediction (see ``scoring.stand_in_prediction``) replaces the
model so that every rule, feedback, explanation and risk step, and every
report on top, is exactly reproducible from the raw tables.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import clean, explain, feedback, joins, reviews
from shelfcast.operators import features as feats
from shelfcast.operators import rules as rules_ops
from shelfcast.plans import memo, scoring
from shelfcast.session import work_dir
from shelfcast.sources.buckets import bucketed_joins, bucketed_tables
from shelfcast.sources.schemas import KEY, OPTIONAL_TABLES, RETAIL_TABLES
from shelfcast.sources.tables import input_version, load_catalog, read_table


@functools.cache
def _code_version() -> str:
    """A digest of this package's source, so outputs of a changed library are never reused."""
    package = pathlib.Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(package.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def run_folder(spark: SparkSession, root: str, kind: str, tables: Sequence[str] = RETAIL_TABLES) -> str:
    """A stable output folder for runs over ``root`` with this library version.

    A rerun replaces the previous run; changed input files or another library
    version get a folder of their own.
    """
    tag = hashlib.sha1("|".join([root.rstrip("/"), _code_version(), input_version(spark, root, tables)]).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/shelfcast/{kind}/{tag}"


def state_folder(spark: SparkSession, root: str, kind: str) -> str:
    """The lasting folder of state kept about ``root``: it stays the same when files arrive or the library changes."""
    return f"{work_dir(spark)}/shelfcast/state/{kind}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def all_tables(spark: SparkSession, root: str) -> dict:
    """The tables of ``root``; a missing one is ``None``."""
    return memo.tables(spark, root)


def _predicted(spark: SparkSession, root: str) -> DataFrame:
    return memo.shared(
        spark, root, "stand_in_predicted",
        lambda: scoring.stand_in_prediction(scoring.wide_rows(all_tables(spark, root))),
    )


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """All scored columns of every sales row (stand-in prediction)."""
    return memo.shared(
        spark, root, "stand_in_scored",
        lambda: scoring.score_panel(_predicted(spark, root), scoring.bias_from_log(all_tables(spark, root)["reviewer_edits"])),
    )


def dashboard_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard table of a stand-in run, as a lazy plan (nothing written)."""
    return scoring.dashboard(scored_rows(spark, root))


def alert_rows(spark: SparkSession, root: str) -> DataFrame:
    return explain.select_alerts(dashboard_rows(spark, root))


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    return scoring.forecast(scored_rows(spark, root))


def demand_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted demand after the ordered uplift and dampening rules."""
    return scoring.adjust_and_size(_predicted(spark, root)).select(*KEY, "predicted_units", "adjusted_demand")


def inventory_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Safety stock, lead-time demand and recommended inventory before reviewer feedback."""
    return scoring.adjust_and_size(_predicted(spark, root)).select(
        *KEY, "adjusted_demand", "safety_stock", "lead_time_demand", "recommended_inventory"
    )


def apply_reviewer_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted demand shifted by the store-product reviewer bias, never below zero."""
    t = memo.tables(spark, root, "reviewer_edits")
    sized = scoring.adjust_and_size(_predicted(spark, root))
    shifted = feedback.apply_feedback(sized, scoring.bias_from_log(t["reviewer_edits"]))
    return shifted.select(*KEY, "adjusted_demand", "recommended_inventory")


def review_feedback_loop(spark: SparkSession, root: str) -> DataFrame:
    """Demand before and after the reviewers' per-pair bias, with the bias itself."""
    t = memo.tables(spark, root, "reviewer_edits")
    sized = scoring.adjust_and_size(_predicted(spark, root))
    bias = scoring.bias_from_log(t["reviewer_edits"])
    before = sized.select(*KEY, F.col("adjusted_demand").alias("demand_before"))
    joined = before.join(bias.select("store_id", "product_id", "mean_adjustment"), ["store_id", "product_id"], "left")
    adj = F.coalesce(F.col("mean_adjustment"), F.lit(0.0))
    after = F.col("demand_before") + adj
    return joined.select(
        *KEY,
        "demand_before",
        adj.alias("mean_adjustment"),
        F.when(after.isNull(), None).otherwise(F.greatest(after, F.lit(0.0))).alias("demand_after"),
    )


def reason_flags(spark: SparkSession, root: str) -> DataFrame:
    """The ordered reason labels of each scored row."""
    return scored_rows(spark, root).select(*KEY, "reason_flags")


def classify_risk(spark: SparkSession, root: str) -> DataFrame:
    """Stockout / overstock risk classes of each scored row."""
    return scored_rows(spark, root).select(
        *KEY,
        "inventory_on_hand",
        "adjusted_demand",
        "stockout_risk",
        "overstock_risk",
        "stockout_probability",
        "risk_severity",
    )


def select_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard rows that carry a stockout or overstock alert."""
    return alert_rows(spark, root)


def flag_categories(spark: SparkSession, root: str) -> DataFrame:
    """Review categories found in each forecast row's reason text."""
    return explain.flag_categories(forecast_rows(spark, root)).select(*KEY, "reason_flags", "categories")


def write_forecast_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Score every sales row and write the full, dashboard, forecast and alerts tables.

    Returns the dashboard table as written.
    """
    out = scoring.write_outputs(spark, scored_rows(spark, root), run_folder(spark, root, "stand_in_run"))
    return out["dashboard"]


def score_from_bucketed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The run of ``write_forecast_outputs`` over landed tables whose joins shuffle no sales rows.

    For folders that are scored often: the tables are dealt into buckets once,
    when new files have arrived, and every run after that joins them in place.
    """
    tables = bucketed_tables(spark, root, f"{work_dir(spark)}/shelfcast/bucketed")
    with bucketed_joins(spark):
        out = scoring.write_outputs(spark, scoring.stand_in_scored(tables, placed=True), run_folder(spark, root, "bucketed_run"))
    return out["dashboard"]


def score_core_tables_only(spark: SparkSession, root: str) -> DataFrame:
    """The daily run of a retailer that keeps sales and stores alone; the dashboard table as written.

    Every other table counts as missing, also when it exists: no promotions,
    events, weather or reviews, the demand proxies equal the units sold, and
    orders take seven days.
    """
    tables = load_catalog(spark, root, names=["sales_history", "stores"])
    out = scoring.write_outputs(spark, scoring.stand_in_scored(tables), run_folder(spark, root, "core_run"))
    return out["dashboard"]


OPTIONAL_RUN_COLUMNS = [
    *KEY,
    "price_index",
    "regular_price",
    "promo_price",
    "signal_strength",
    "predicted_units",
    "adjusted_demand",
    "recommended_inventory",
    "stockout_risk",
    "overstock_risk",
]


def score_with_optional_signals(spark: SparkSession, root: str) -> DataFrame:
    """The daily run with a price index, live demand spikes and generic review scores.

    The price index moves the regular price, a strong live signal raises the
    demand before inventory is sized, and the mean review score of a store and
    product takes the place of the review log.
    """
    names = [n for n in RETAIL_TABLES if n != "reviewer_edits"] + OPTIONAL_TABLES
    tables = load_catalog(spark, root, names=names)
    review = tables.pop("forecast_review")
    bias = None if review is None else feedback.reviewer_bias(feedback.review_corrections(review))
    scored = scoring.score_panel(scoring.stand_in_prediction(scoring.wide_rows(tables)), bias)
    scored = scored.withColumns({c: F.lit(0.0) for c in ("price_index", "signal_strength") if c not in scored.columns})
    out = scoring.write_outputs(spark, scored, run_folder(spark, root, "optional_run", names))
    return out["full"].select(*OPTIONAL_RUN_COLUMNS)


def run_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows, stockout risks and overstock risks of a run."""
    return scoring.run_summary(dashboard_rows(spark, root))


def city_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stockout and overstock alerts per city from sales, promotions and stores alone.

    A narrow run: promotions (discount normalised), store city and the
    weekend flag feed the stand-in prediction and the stockout, promotion and
    weekend rules; risk is classed as in the full run.
    """
    t = memo.tables(spark, root, "sales_history", "promotions", "stores")
    df = joins.join_promotions(t["sales_history"].drop("_ord"), t["promotions"])
    df = clean.normalize_discount(df)
    df = joins.join_store_city(df, t["stores"])
    df = feats.calendar_features(df)
    df = scoring.stand_in_prediction(df)
    df = rules_ops.demand_adjustments(
        df.select(*KEY, "city", "units_sold", "inventory_on_hand", "stockout_flag", "discount_pct", "promo_flag", "is_weekend", "predicted_units")
    )
    df = explain.classify_risk(df)
    kind = F.when(F.col("stockout_risk"), F.lit("Stockout")).when(F.col("overstock_risk"), F.lit("Overstock"))
    return (
        df.select(F.coalesce(F.col("city"), F.lit("unknown")).alias("city"), kind.alias("alert_type"))
        .filter(F.col("alert_type").isNotNull())
        .groupBy("city", "alert_type")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def review_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Numeric corrections from the current approved and edited decisions."""
    latest = reviews.latest_reviews(read_table(spark, root, "reviewer_edits", with_order=True))
    return feedback.review_corrections(latest)


def reviewer_bias_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean reviewer correction per store and product."""
    return feedback.reviewer_bias(review_corrections(spark, root))

