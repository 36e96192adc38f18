"""Physical-plan checks: no Python on the rows, broadcast dimensions, pruned and pushed scans."""

import contextlib
import datetime as dt
import glob
import io

from compare import data_root
from pyspark.sql import functions as F

from shelfcast.operators import explain, joins, reports, settled
from shelfcast.plans import report_jobs, scoring, scoring_jobs
from shelfcast.plans.panel import build_daily_panel, reduce_side_tables
from shelfcast.sources.buckets import bucketed_joins, bucketed_tables
from shelfcast.sources.tables import load_catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scoring_runs_without_python(spark):
    text = plan_text(scoring_jobs.dashboard_rows(spark, data_root("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_thirty_days_of_outputs_read_two_months(spark, scratch):
    scoring.write_outputs(spark, scoring_jobs.scored_rows(spark, data_root("sf0.001")), scratch)
    days = (dt.date(2024, 1, 20), dt.date(2024, 2, 18))
    for name in ("dashboard", "forecast", "alerts"):
        source = reports.read_report_source(spark, [f"{scratch}/{name}"], ["date", "store_id", "adjusted_demand"], date_range=days)
        found = sorted(map(str, source.collect()))
        whole = spark.read.parquet(f"{scratch}/{name}").filter(F.col("date").between(*days)).select("date", "store_id", "adjusted_demand")
        assert found == sorted(map(str, whole.collect())) and found
        for part in glob.glob(f"{scratch}/{name}/sales_month=*/*.parquet"):
            if "2024-01" not in part and "2024-02" not in part:
                with open(part, "wb") as file:
                    file.write(b"damaged for the test: other months are never read")
        assert sorted(map(str, source.collect())) == found


def test_bucketed_tables_join_without_shuffling_sales(spark, scratch):
    tables = bucketed_tables(spark, data_root("sf0.001"), scratch, 3)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with bucketed_joins(spark):
        pairs = [joins.capacity_profile(tables["store_capacity"]), joins.volatility_profile(tables["demand_volatility"])]
        joined = joins.join_promotions(
            joins.join_daily_signals(tables["sales_history"], tables["feature_store"], tables["web_traffic_signals"]), tables["promotions"]
        )
        try:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            for profile in pairs:
                joined = joined.join(profile, ["store_id", "product_id"], "left")
            text = plan_text(joined)
            assert text.count("SortMergeJoin") >= 5 and "Exchange" not in text
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_dimensions_are_broadcast(spark):
    text = plan_text(scoring_jobs.dashboard_rows(spark, data_root("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 4


def test_report_scans_are_pruned(spark):
    text = plan_text(report_jobs.overview_kpis(spark, data_root("sf0.001")))
    sales_scans = [line for line in text.splitlines() if "ReadSchema" in line and "units_sold" in line]
    assert sales_scans and all("sell_price" not in line for line in sales_scans)


def test_scope_filter_reaches_the_scan(spark):
    text = plan_text(report_jobs.filter_report_scope(spark, data_root("sf0.001")))
    assert "PushedFilters" in text and "GreaterThanOrEqual(date" in text


def test_dimension_texts_are_never_shuffled_with_the_sales(spark):
    """With profiles too large to broadcast, the sales rows move before the dimensions widen them."""
    tables = load_catalog(spark, data_root("sf0.001"))
    sides = reduce_side_tables(tables)
    sides = {k: v.hint("merge") if k in ("store_capacity", "supplier_lead_times", "demand_volatility") else v for k, v in sides.items()}
    moved = [
        line for line in build_daily_panel(tables, sides=sides)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line
    ]
    keys = ["capacity" if "rightHint=(strategy=merge)" in line else "dimension" for line in moved if "LeftOuter" in line]
    assert keys == ["dimension"] * 4 + ["capacity"] * 6


def test_forecast_and_alerts_come_from_the_written_dashboard(spark, scratch):
    """They hold the dashboard's rows, in no more files than the dashboard has."""
    out = scoring.write_outputs(spark, scoring_jobs.scored_rows(spark, data_root("sf0.001")), scratch)
    assert out["forecast"].count() == out["dashboard"].count()
    assert explain.select_alerts(out["dashboard"]).exceptAll(out["alerts"]).isEmpty()
    files = {name: len(glob.glob(f"{scratch}/{name}/*/*.parquet")) for name in ("dashboard", "forecast", "alerts")}
    assert files["alerts"] <= files["dashboard"] and files["forecast"] <= files["dashboard"]


def test_written_rows_are_read_in_larger_parts_without_a_shuffle(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 32 * cores)
    parts = scoring.in_large_parts(rows)
    assert parts.rdd.getNumPartitions() == 2 * cores and parts.count() == 1000
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    assert scoring.in_large_parts(spark.range(0, 10, 1, cores)).rdd.getNumPartitions() == cores


@contextlib.contextmanager
def nothing_broadcast(spark):
    """Plans as they are for tables too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def test_daily_tables_and_profiles_share_one_shuffle_of_the_sales(spark):
    """Seven tables are moved once each: the sales, three daily tables and three profiles."""
    tables = load_catalog(spark, data_root("sf0.001"))
    small = {name: tables[name] for name in (
        "sales_history", "feature_store", "web_traffic_signals", "promotions", "store_capacity", "supplier_lead_times", "demand_volatility"
    )}
    with nothing_broadcast(spark):
        plan = build_daily_panel(small, discount_unit="fraction")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 6 and plan.count("Exchange hashpartitioning") == 7


def test_fractions_alone_leave_the_sales_where_they_are(spark):
    """Both sides of the comparison wait for a discount that is too large to be a fraction."""
    tables = load_catalog(spark, data_root("sf0.001"), names=["sales_history", "promotions"])
    percent = joins.discount_in_percent(tables["sales_history"], tables["promotions"])
    steps = spark.range(1).select(percent)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Filter" in line and "scalar-subquery" in line for line in steps) >= 2


def test_settled_sales_are_compared_after_they_are_dealt_out(spark):
    plan = settled.settle_sales(load_catalog(spark, data_root("sf0.001"), names=["sales_history"])["sales_history"])
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in steps and "Aggregate" not in steps[steps.index("Exchange"):]
