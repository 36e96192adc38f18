"""Dashboard reports on a few made-up scored rows, from the rows and from their daily rollup."""

import datetime as dt
import glob

import pytest

from shelfcast.operators import reports, reviews, rollup

D = dt.date
COLUMNS = (
    "date date, city string, store_id bigint, product_id bigint, units_sold bigint, adjusted_demand double,"
    " inventory_on_hand bigint, promo_flag int, event_flag int, stockout_risk boolean, overstock_risk boolean"
)
ROWS = [
    (D(2024, 1, 1), "Alpha", 1, 10, 4, 8.0, 5, 1, 0, True, False),  # a Monday, in season
    (D(2024, 1, 1), "Alpha", 1, 10, 4, 8.0, 5, 1, 0, True, False),  # the same row again
    (D(2024, 1, 1), "Beta", 2, 11, 1, 2.0, 9, 0, 0, False, True),
    (D(2024, 2, 6), "Beta", 2, 10, 2, 3.5, 4, 0, 1, False, False),
    (D(2024, 7, 2), "Beta", 2, 11, 3, 1.0, 9, 0, 1, False, True),
    (None, None, 3, 12, 7, 6.0, 6, 0, 0, False, False),
]


@pytest.fixture(scope="module", params=["rows", "rollup"])
def source(spark, request):
    """``(all rows, rows of days, rows of products)`` in either form."""
    rows = spark.createDataFrame(ROWS, COLUMNS)
    if request.param == "rows":
        return rows, rows, rows
    rolled = rollup.daily_rollup(rows).cache()
    return rolled, rolled.filter("level = 'day'"), rolled.filter("level = 'product'")


def values(df):
    return [tuple(r) for r in df.collect()]


def test_overview(source):
    whole, days, _ = source
    assert values(reports.overview_kpis(whole)) == [(3, 3, 3, 1)]
    alerts = days.filter("stockout_risk OR overstock_risk")
    assert values(reports.overview_risk_counts(alerts)) == [(2, 2)]
    assert values(reports.alert_breakdown(alerts)) == [(2, 2, 2)]
    assert sorted(values(reports.alerts_by_city(alerts))) == [("Alpha", "Stockout", 2), ("Beta", "Overstock", 2)]


def test_demand_over_time(source):
    _, days, _ = source
    assert values(reports.daily_demand_history(days)) == [(D(2024, 1, 1), 18.0, 9), (D(2024, 2, 6), 3.5, 2), (D(2024, 7, 2), 1.0, 3)]
    assert values(reports.recent_demand_trend(days.filter("date < '2024-03-01'"), 40)) == [(D(2024, 1, 1), 18.0), (D(2024, 2, 6), 3.5)]
    assert values(reports.season_comparison(days)) == [("in_season", 5.375, 4), ("off_season", 1.0, 1)]
    assert values(reports.season_comparison(days.filter("month(date) = 7"))) == []


def test_effects(spark, source):
    _, days, products = source
    assert values(reports.promotion_effect(days)) == [(0, 3.125, 4), (1, 8.0, 2)]
    assert values(reports.event_effect(days)) == [(0, 6.0, 4), (1, 2.25, 2)]
    week = [(r.day_name, r.avg_demand) for r in reports.weekday_profile(spark, days).collect()]
    assert week[:3] == [("Monday", 6.0), ("Tuesday", 2.25), ("Wednesday", None)] and len(week) == 7
    assert values(reports.top_products(products, 2)) == [(1, 10, 6.5), (2, 12, 6.0)]


def test_no_rows(spark, source):
    _, days, products = source
    none = days.filter("false")
    assert values(reports.alert_breakdown(none)) == [(0, 0, 0)]
    assert values(reports.overview_risk_counts(none)) == [(0, 0)]
    assert values(reports.promotion_effect(none)) == values(reports.top_products(products.filter("false"))) == []


def test_every_page_reads_its_own_range(spark, scratch):
    rows = [(D(2024, 1, 1 + n % 28) if n % 9 else None, n % 5, n % 7, float(n % 3), 1.0, "pending") for n in range(200)]
    queue = spark.createDataFrame(rows, "date date, store_id bigint, product_id bigint, predicted_units double, adjusted_demand double, status string")
    reviews.write_review_ranges(queue, scratch, 6)
    for page in (0, 1, 7, 13, 14, -1):
        assert values(reviews.page_of_ranges(spark, scratch, page)) == values(reviews.review_page(queue, page))
    first = values(reviews.page_of_ranges(spark, scratch, 0, 5))
    for part in glob.glob(f"{scratch}/rows/{reviews.RANGE_COL}=[1-9]/*.parquet"):
        with open(part, "wb") as file:
            file.write(b"damaged for the test: a page of the first range never reads this")
    assert values(reviews.page_of_ranges(spark, scratch, 0, 5)) == first
    reviews.write_review_ranges(queue.filter("false"), scratch, 6)
    assert values(reviews.page_of_ranges(spark, scratch, 3)) == []
