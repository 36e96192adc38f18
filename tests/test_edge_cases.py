"""Thresholds and defaults of the rules, on rows built in the test."""

import datetime as dt

import pytest
from builders import table, worked_catalog, with_prediction
from pyspark.sql import functions as F

from shelfcast.operators import clean, explain, features, feedback, joins, reports, reviews
from shelfcast.plans import scoring
from shelfcast.plans.panel import build_daily_panel, build_feature_matrix

DAY = dt.date(2024, 1, 6)
K = {"date": DAY, "store_id": 1, "product_id": 10}


def _panel_row(spark, **overrides):
    return build_daily_panel(worked_catalog(spark, **overrides)).collect()[0]


@pytest.mark.parametrize("largest,scaled", [(1.5, True), (1.51, False)])
def test_discount_unit_guess(spark, largest, scaled):
    promos = [dict(K, discount_pct=0.2), dict(K, date=dt.date(2024, 1, 7), discount_pct=largest)]
    sales = [dict(K, units_sold=1), dict(K, date=dt.date(2024, 1, 7), units_sold=1)]
    row = _panel_row(spark, promotions=promos, sales_history=sales)
    assert row["discount_pct"] == pytest.approx(20.0 if scaled else 0.2)


def test_first_event_wins_even_if_weaker(spark):
    events = [
        dict(date="2024-01-06", event_name="a", city="Alpha", impact_level="LOW"),
        dict(date="2024-01-06", event_name="b", city="Alpha", impact_level="HIGH"),
    ]
    row = _panel_row(spark, events_calendar=events)
    assert row["impact_score"] == 1 and row["event_name"] == "a"


def test_impact_levels_are_not_trimmed(spark):
    events = [dict(date="2024-01-06", event_name="a", city="Alpha", impact_level=" high")]
    row = _panel_row(spark, events_calendar=events)
    assert row["impact_score"] == 0 and row["event_flag"] == 0


def test_capacity_first_value_whatever_the_date(spark):
    cap = [dict(K, value=0.0), dict(K, date=dt.date(2024, 1, 1), value=1.0)]
    row = _panel_row(spark, store_capacity=cap)
    assert row["safety_stock_days"] == 1.0 and row["reorder_point"] == 2.0


def test_capacity_defaults(spark):
    unmatched = _panel_row(spark, store_capacity=[dict(K, store_id=2, value=0.3)])
    assert (unmatched["safety_stock_days"], unmatched["reorder_point"]) == (0.0, 0.0)
    cat = worked_catalog(spark)
    cat["store_capacity"] = None
    absent = build_daily_panel(cat).collect()[0]
    assert (absent["safety_stock_days"], absent["reorder_point"]) == (7.0, 14.0)


def test_web_defaults(spark):
    unmatched = _panel_row(spark, web_traffic_signals=[dict(K, store_id=2, value=0.3)])
    assert unmatched["search_rank"] == 101
    cat = worked_catalog(spark)
    cat["web_traffic_signals"] = None
    assert build_daily_panel(cat).collect()[0]["search_rank"] == 50


def test_supplier_threshold_is_strict(spark):
    row = _panel_row(spark, supplier_lead_times=[dict(K, value=0.7)])
    assert row["tariff_risk_flag"] == 0


def test_iso_week_53_and_light_rain(spark):
    d = dt.date(2021, 1, 3)
    k = {"date": d, "store_id": 1, "product_id": 10}
    cat = worked_catalog(
        spark,
        sales_history=[dict(k, units_sold=1)],
        weather=[dict(date=d, city="Alpha", weather_condition="Light Rain")],
    )
    row = build_feature_matrix(cat).collect()[0]
    assert row["week_of_year"] == 53.0 and row["is_rainy"] == 0.0


def test_null_date_row_kept_with_zero_calendar(spark):
    cat = worked_catalog(spark, sales_history=[dict(K, units_sold=3), dict(K, date=None, units_sold=4)])
    rows = build_feature_matrix(cat).collect()
    assert len(rows) == 2
    nulls = [r for r in rows if r["date"] is None]
    assert nulls[0]["month"] == 0.0 and nulls[0]["week_of_year"] == 0.0


def test_event_date_parsing(spark):
    ev = table(spark, "events_calendar", [
        dict(date="2024-02-29"), dict(date="2024-02-30"), dict(date="31/02/2024"), dict(date="TBD"),
        dict(date=""), dict(date=" 2024-01-01"), dict(date="06.01.2024"), dict(date=None),
    ])
    out = [r["date"] for r in clean.coerce_event_dates(ev).collect()]
    assert out == [dt.date(2024, 2, 29)] + [None] * 7


def test_lag_ratio_neutral_on_zero(spark):
    df = spark.createDataFrame([(0.0, 5.0), (4.0, 0.0), (None, 2.0), (-3.0, 2.0)], "lag_7 double, lag_14 double")
    assert [r["lag_ratio"] for r in features.lag_ratio(df).collect()] == [1.0, 1.0, 1.0, -1.5]


def _flags(spark, **cols):
    base = dict(rolling_avg_7=0.0, predicted_units=0.0, event_flag=0, impact_score=0, promo_flag=0,
                discount_pct=0.0, is_weekend=0, is_rainy=0, stockout_flag=0, volatility_score=0.0,
                add_to_cart_count=0, tariff_risk_flag=0)
    base.update(cols)
    df = spark.createDataFrame([tuple(base.values())], list(base.keys()))
    return explain.reason_flags(df).collect()[0]["reason_flags"]


def test_reason_flag_thresholds(spark):
    assert _flags(spark, promo_flag=1, discount_pct=20.0) == "High Discount (20%)"
    assert _flags(spark, promo_flag=1, discount_pct=22.5) == "High Discount (22%)"
    assert _flags(spark, promo_flag=1, discount_pct=19.9) == "Promotion Active"
    assert _flags(spark, volatility_score=0.5, add_to_cart_count=300) == "Normal"
    assert _flags(spark, rolling_avg_7=10.0, predicted_units=4.0) == "Sudden Drop ↓"


def _risk(spark, inventory, demand):
    df = spark.createDataFrame([(inventory, demand)], "inventory_on_hand bigint, adjusted_demand double")
    r = explain.classify_risk(df).collect()[0]
    return r["stockout_risk"], r["overstock_risk"], r["risk_severity"]


def test_risk_boundaries(spark):
    assert _risk(spark, 10, 10.0) == (False, False, "🟢 OK")
    assert _risk(spark, 20, 10.0) == (False, False, "🟢 OK")
    assert _risk(spark, 1, 0.0) == (False, True, "🟡 Warning – Overstock")
    assert _risk(spark, None, 3.0)[0] is True


def test_feedback_floor_at_zero(spark):
    cat = worked_catalog(spark)
    predicted = with_prediction(scoring.wide_rows(cat), 5.0)
    bias = spark.createDataFrame([(1, 10, -500.0)], "store_id bigint, product_id bigint, mean_adjustment double")
    out = scoring.score_panel(predicted, bias).collect()[0]
    assert out["adjusted_demand"] == 0.0


def test_generic_review_scores(spark):
    generic = spark.createDataFrame([(1, 10, 0.0)], "store_id bigint, product_id bigint, value double")
    assert feedback.review_corrections(generic).collect()[0]["adjustment"] == pytest.approx(-20.0)


def test_leading_space_status(spark):
    # Made-up review decisions for the test.
    log = table(spark, "reviewer_edits", [
        dict(K, predicted_units=5.0, adjusted_units=5.0, status=" Approved", reviewed_at=dt.datetime(2024, 1, 2)),
    ])
    latest = reviews.latest_reviews(log)
    assert reviews.accepted_reviews(latest).count() == 1
    assert feedback.review_corrections(latest).count() == 0


def test_seven_day_sum_includes_the_seventh_day(spark):
    rows = [(dt.date(2024, 1, 2), 1, 1, 5, 1.0), (dt.date(2024, 1, 8), 1, 1, 5, 2.0), (dt.date(2024, 1, 9), 1, 1, 5, 4.0)]
    df = spark.createDataFrame(rows, "date date, store_id bigint, product_id bigint, units_sold bigint, adjusted_demand double")
    r = reports.overview_kpis(df).collect()[0]
    assert r["demand_7d"] == 7 and r["units_30d"] == 15


def test_weekday_profile_always_seven_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6), 3.0)], "date date, adjusted_demand double")
    rows = reports.weekday_profile(spark, df).collect()
    assert [r["day_name"] for r in rows][:2] == ["Monday", "Tuesday"] and len(rows) == 7
    assert rows[5]["avg_demand"] == 3.0 and rows[0]["avg_demand"] is None


def test_flag_categories(spark):
    texts = ["Sudden Spike ↑, Festival/Event Impact", "Weekend Effect", None, " nan ", "x" * 45]
    df = spark.createDataFrame([(t,) for t in texts], "reason_flags string")
    out = [r["categories"] for r in explain.flag_categories(df).collect()]
    assert out[0] == ["Sudden Spike", "Event Conflict"]
    assert out[1] == ["Weekend Effect"]
    assert out[2] == ["—"] and out[3] == ["—"]
    assert out[4] == ["x" * 40 + "…"]


def test_store_city_is_first_arrival(spark):
    stores = table(spark, "stores", [dict(store_id=1, city="First"), dict(store_id=1, city="Second")])
    sales = table(spark, "sales_history", [dict(K, units_sold=1)]).drop("_ord")
    assert joins.join_store_city(sales, stores).collect()[0]["city"] == "First"


def test_null_keys_never_match(spark):
    cat = worked_catalog(spark, sales_history=[dict(K, date=None, units_sold=1)],
                         feature_store=[dict(K, date=None, value=0.9)])
    row = build_daily_panel(cat).collect()[0]
    assert row["feature_store_score"] == 0.0


def test_mean_reduced_capacity_profile(spark):
    cap = table(spark, "store_capacity", [
        dict(K, value=0.2), dict(K, value=0.9), dict(K, date=dt.date(2024, 1, 7), value=0.4),
    ])
    row = joins.capacity_profile(cap, reduce="mean").collect()[0]
    # First score per day (0.2 and 0.4), then their mean 0.3: round(29 x 0.3 + 1) = 10.
    assert row["capacity_score"] == pytest.approx(0.3)
    assert row["safety_stock_days"] == 10.0 and row["reorder_point"] == 20.0


def test_later_batch_wins_equal_review_times(spark, scratch):
    # Made-up review decisions for the test.
    same = dt.datetime(2024, 1, 2, 8, 0)
    first = table(spark, "reviewer_edits", [dict(K, adjusted_units=1.0, status="edited", reviewed_at=same)])
    second = table(spark, "reviewer_edits", [dict(K, adjusted_units=2.0, status="edited", reviewed_at=same)])
    reviews.upsert_batch(spark, first, 0, scratch)
    current = reviews.upsert_batch(spark, second, 1, scratch).collect()
    assert len(current) == 1 and current[0]["adjusted_units"] == 2.0


def test_outputs_written_as_csv_keep_their_schema(spark, scratch):
    from shelfcast.plans import scoring

    scored = scoring.stand_in_scored(worked_catalog(spark))
    out = scoring.write_outputs(spark, scored, scratch, fmt="csv")
    assert out["dashboard"].count() == 1
    assert out["alerts"].columns == out["dashboard"].columns
    assert out["summary"].first()["rows"] == 1


def test_projection_values_and_tags(spark):
    # Made-up accepted decisions for the test: two on Friday 2024-12-27, one on a Monday.
    fri, mon = dt.date(2024, 12, 27), dt.date(2024, 12, 23)
    rows = [
        dict(date=fri, store_id=1, product_id=1, predicted_units=4.0, adjusted_units=None, status="edited",
             reviewed_at=dt.datetime(2024, 12, 27, 12)),
        dict(date=fri, store_id=2, product_id=1, predicted_units=6.0, adjusted_units=None, status="approved",
             reviewed_at=dt.datetime(2024, 12, 27, 9)),
        dict(date=mon, store_id=1, product_id=1, predicted_units=2.0, adjusted_units=None, status="approved",
             reviewed_at=None),
    ]
    accepted = table(spark, "reviewer_edits", rows)
    out = {r["date"]: r for r in reviews.seven_day_projection(accepted, fri).collect()}
    assert len(out) == 7
    # Adjusted units are null on every row, so predicted units are projected.
    assert out[fri]["predicted"] == 5.0 and out[fri]["type"] == "Approved"
    assert out[dt.date(2024, 12, 30)]["predicted"] == 2.0
    assert out[dt.date(2024, 12, 28)]["predicted"] == 4.0 and out[dt.date(2024, 12, 28)]["type"] == "Extrapolated"
    kpis = reviews.projection_kpis(reviews.seven_day_projection(accepted, fri)).collect()[0]
    assert kpis["peak_date"] == fri and kpis["peak_value"] == 5.0


def test_report_scope_filters(spark):
    rows = [(dt.date(2024, 1, 1), "A", 1, 1), (dt.date(2024, 4, 1), "A", 1, 1), (None, "A", 1, 1), (dt.date(2024, 2, 1), "B", 2, 1)]
    df = spark.createDataFrame(rows, "date date, city string, store_id bigint, product_id bigint")
    assert reports.filter_scope(df).count() == 4
    assert reports.filter_scope(df, city="A", date_range=("2024-01-01", "2024-03-31")).count() == 1
    assert reports.filter_scope(df.drop("city"), city="A").count() == 4


def test_promo_flag_fallbacks(spark):
    def flags(df):
        return [r["promo_flag"] for r in reports.infer_promo_event_flags(df).orderBy("k").collect()]

    base = spark.createDataFrame([(1, "Promotion Active"), (2, "Weekend Effect")], "k int, reason_flags string")
    assert flags(base) == [1, 0]
    assert flags(base.withColumn("discount_pct", F.lit(0.0))) == [0, 0]
    assert flags(base.withColumn("display_flag", F.lit("yes"))) == [1, 1]
    events = reports.infer_promo_event_flags(base).orderBy("k").collect()
    assert [r["event_flag"] for r in events] == [0, 0]


def test_alert_kinds_fall_back_to_stockout_flag(spark):
    df = spark.createDataFrame([("c", 1, "false"), ("c", 0, "true"), ("d", 0, "no")],
                               "city string, stockout_flag int, overstock_risk string")
    r = reports.alert_breakdown(df).collect()[0]
    assert (r["stockouts"], r["overstocks"], r["cities"]) == (1, 1, 1)
