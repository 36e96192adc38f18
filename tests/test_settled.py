"""Settled sales, stockout rates, campaigns, reviewer value and orders on a few made-up rows."""

import datetime as dt

from builders import table, worked_catalog

from shelfcast.operators import settled
from shelfcast.plans import scoring

A, B = dt.date(2024, 1, 6), dt.date(2024, 1, 9)


def sale(date, store, product, units, flag=0, stock=10):
    return dict(date=date, store_id=store, product_id=product, units_sold=units, stockout_flag=flag, inventory_on_hand=stock)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_the_last_delivery_counts_once(spark):
    rows = [sale(A, 1, 10, 5), sale(A, 1, 10, None), sale(None, 1, 10, 9), sale(B, 1, 10, -2), sale(B, 1, 10, -2)]
    once = settled.settle_sales(table(spark, "sales_history", rows))
    twice = settled.settle_sales(table(spark, "sales_history", rows + rows))
    assert values(once, "date", "units_sold") == values(twice, "date", "units_sold") == [(A, None), (B, -2)]


def test_equal_stockout_rates_share_a_rank(spark):
    rows = [sale(A, s, p, 1, flag) for s, p, flag in [(1, 1, 1), (1, 2, 0), (2, 1, 1), (2, 2, None), (3, 1, 0), (4, 1, 1)]]
    rates = settled.stockout_rates(settled.settle_sales(table(spark, "sales_history", rows)))
    assert values(rates, "store_id", "stockout_rate", "stockout_rank") == [(1, 0.5, 2), (2, 0.5, 2), (3, 0.0, 4), (4, 1.0, 1)]


def test_campaigns_are_compared_with_days_without_promotion(spark):
    days = [A + dt.timedelta(n) for n in range(4)]
    rows = [sale(d, 1, 10, n) for d, n in zip(days, (2, 4, 9, 6))] + [sale(A, 2, 10, 8), sale(days[3], 1, 11, None)]
    promos = [dict(date=days[2], store_id=1, product_id=10, campaign_name=" SPRING "), dict(date=days[3], store_id=1, product_id=10, campaign_name="spring"),
              dict(date=days[3], store_id=1, product_id=10, campaign_name="late"), dict(date=A, store_id=2, product_id=10, campaign_name="  ")]
    found = settled.campaign_uplift(settled.settle_sales(table(spark, "sales_history", rows)), table(spark, "promotions", promos))
    assert sorted(map(tuple, found.collect())) == [("spring", 2, 2, 15, 6.0, 150.0), ("unknown", 1, 0, 0, 0.0, None)]


def test_orders_follow_the_current_row_alone(spark):
    rows = [sale(A, 1, 10, 500), sale(B, 1, 10, 8, stock=1000), sale(B, 1, 10, 9, stock=2), sale(A, 2, 10, 9, stock=10_000), sale(None, 3, 10, 9)]
    current = settled.current_rows(table(spark, "sales_history", rows))
    assert values(current, "store_id", "units_sold") == [(1, 9), (2, 9)]
    orders = settled.replenishment_orders(scoring.stand_in_scored(worked_catalog(spark) | {"sales_history": current}))
    assert values(orders, "store_id", "stock_date", "inventory_on_hand") == [(1, B, 2)]
    assert all(r.order_units == r.recommended_inventory - 2 for r in orders.collect())


def test_spare_stock_moves_to_stores_that_lack_it(spark):
    """Product 10: 12 spare and 9 needed units in three stores each; product 11 has nothing to spare."""
    rows = [(1, 10, 15, 10.0), (2, 10, 3, 7.5), (3, 10, 14, 10.0), (4, 10, 0, 4.0), (5, 10, 8, 5.0), (6, 10, None, 0.5), (7, 10, 6, 6.0), (1, 11, 1, 5.0)]
    plan = settled.stock_transfers(spark.createDataFrame(rows, "store_id bigint, product_id bigint, inventory_on_hand bigint, recommended_inventory double")).collect()
    assert {(r.product_id, r.from_store_id, r.to_store_id): r.transfer_units for r in plan} == {
        (10, 1, 2): 4.5, (10, 1, 4): 0.5, (10, 3, 4): 3.5, (10, 3, 6): 0.5,
    }


def test_stock_runs_down_by_the_forecast(spark):
    days = [B + dt.timedelta(n) for n in range(1, 4)]
    current = spark.createDataFrame([(A, 1, 10, 5), (B, 1, 11, None), (B, 2, 10, 9)], "date date, store_id bigint, product_id bigint, inventory_on_hand bigint")
    ahead = [(s, p, d, 3.0) for s, p in [(1, 10), (1, 11), (2, 10)] for d in days]
    found = settled.run_down(current, spark.createDataFrame(ahead, "store_id bigint, product_id bigint, date date, predicted_units double"))
    left = {}
    for r in found.orderBy("date").collect():
        left.setdefault((r.store_id, r.product_id, r.stock_date, r.runout_date), []).append(r.stock_left)
    assert left == {(1, 10, A, days[1]): [2, -1, -4], (1, 11, B, days[0]): [-3, -6, -9], (2, 10, B, None): [6, 3, 0]}
