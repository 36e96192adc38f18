"""Readers: CSV input gives the same panel as Parquet; a missing table falls back to its default."""

import os

import pyarrow.parquet as pq
from compare import data_root, diff, rows_of_spark

from shelfcast.plans.panel import build_daily_panel
from shelfcast.sources.schemas import RETAIL_TABLES
from shelfcast.sources.tables import load_catalog, read_table


def test_csv_tables_give_the_parquet_panel(spark, scratch):
    root = data_root("sf0.001")
    for name in RETAIL_TABLES:
        frame = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()
        frame.to_csv(os.path.join(scratch, f"{name}.csv"), index=False)
    from_csv = build_daily_panel(load_catalog(spark, scratch, fmt="csv"))
    from_parquet = build_daily_panel(load_catalog(spark, root))
    assert diff(rows_of_spark(from_csv), rows_of_spark(from_parquet)) is None


def test_missing_table_is_typed_and_empty(spark, scratch):
    df = read_table(spark, scratch, "promotions")
    assert df.count() == 0 and "discount_pct" in df.columns
    catalog = load_catalog(spark, scratch, names=["promotions"])
    assert catalog["promotions"] is None


def test_landing_quarantines_bad_rows_and_replaces_on_rerun(spark, scratch):
    import datetime as dt

    import pandas as pd

    from shelfcast.sources.ingest import ingest_retail_tables

    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # Made-up calendar rows: one good date, one impossible day, one missing date.
    pd.DataFrame({
        "date": ["2024-01-05", "2024-02-30", None],
        "event_name": ["a", "b", "c"], "event_type": ["x"] * 3, "city": ["Alpha"] * 3, "impact_level": ["LOW"] * 3,
    }).to_parquet(os.path.join(raw, "events_calendar.parquet"))
    pd.DataFrame({
        "date": [dt.date(2024, 1, 5)] * 2, "store_id": [1, None], "product_id": [10, 10],
        "units_sold": [3, 4], "sell_price": [1.0, 2.0], "inventory_on_hand": [5, 6], "stockout_flag": [0, 0],
    }).astype({"store_id": "Int64", "units_sold": "Int64", "inventory_on_hand": "Int64", "stockout_flag": "int32"}).to_parquet(
        os.path.join(raw, "sales_history.parquet")
    )
    out = os.path.join(scratch, "landed")
    counts = {r["table_name"]: r for r in ingest_retail_tables(spark, raw, out).collect()}
    assert (counts["events_calendar"]["rows_landed"], counts["events_calendar"]["rows_quarantined"]) == (1, 2)
    assert (counts["sales_history"]["rows_landed"], counts["sales_history"]["rows_quarantined"]) == (1, 1)
    assert counts["promotions"]["rows_read"] == 0
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine/events_calendar").collect())
    assert reasons == ["invalid date", "null date"]
    again = {r["table_name"]: r for r in ingest_retail_tables(spark, raw, out).collect()}
    assert again == counts
    assert spark.read.parquet(f"{out}/landed/sales_history").count() == 1
