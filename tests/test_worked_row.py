"""The documented worked row, checked stage by stage."""

import datetime as dt

import pytest
from builders import worked_catalog, with_prediction

from shelfcast.plans import scoring
from shelfcast.plans.panel import build_daily_panel, build_feature_matrix

TOL = 1e-9


@pytest.fixture(scope="module")
def catalog(spark):
    # An edited decision that raises the forecast by 10 units (made up for the test).
    review = [
        dict(
            date=dt.date(2024, 1, 6), store_id=1, product_id=10, predicted_units=20.0, adjusted_units=30.0,
            status="edited", reviewer_notes="event week", reviewed_by="rv_test",
            reviewed_at=dt.datetime(2024, 1, 5, 9, 0),
        )
    ]
    return worked_catalog(spark, reviewer_edits=review)


def test_panel_values(catalog):
    row = build_daily_panel(catalog).collect()[0].asDict()
    assert row["discount_pct"] == pytest.approx(25.0)
    assert row["promo_flag"] == 1
    assert row["impact_score"] == 3 and row["event_flag"] == 1
    assert row["safety_stock_days"] == 16.0 and row["reorder_point"] == 32.0
    assert row["avg_lead_time_days"] == 24.0 and row["tariff_risk_flag"] == 1
    assert row["regular_price"] == pytest.approx(100.0) and row["promo_price"] == pytest.approx(75.0)
    assert row["lag_7"] == 10.0 and row["lag_14"] == 8.5 and row["rolling_avg_7"] == 10.0
    assert (row["page_views"], row["add_to_cart_count"], row["search_rank"]) == (4000, 400, 21)


def test_feature_values(catalog):
    row = build_feature_matrix(catalog).collect()[0].asDict()
    assert row["price_discount_depth"] == pytest.approx(0.25)
    assert row["lag_ratio"] == pytest.approx(10 / 8.5)
    assert row["online_interest_score"] == pytest.approx(240.0)
    assert (row["day_of_week"], row["is_weekend"], row["week_of_year"]) == (5.0, 1.0, 1.0)
    assert (row["is_rainy"], row["high_volatility"], row["effective_lead_time"]) == (1.0, 1.0, 24.0)
    assert row["store_id_feature"] == 1.0 and row["product_id_feature"] == 10.0


def test_rules_feedback_labels_and_risk(catalog):
    predicted = with_prediction(scoring.wide_rows(catalog), 20.0)
    sized = scoring.adjust_and_size(predicted).collect()[0]
    assert sized["adjusted_demand"] == pytest.approx(40.095, abs=TOL)
    assert sized["safety_stock"] == pytest.approx(8.019, abs=TOL)
    assert sized["lead_time_demand"] == pytest.approx(1058.508, abs=TOL)
    assert sized["recommended_inventory"] == pytest.approx(1106.622, abs=TOL)

    scored = scoring.score_panel(predicted, scoring.bias_from_log(catalog["reviewer_edits"])).collect()[0]
    assert scored["adjusted_demand"] == pytest.approx(50.095, abs=TOL)
    assert scored["recommended_inventory"] == pytest.approx(1106.622, abs=TOL)
    assert scored["reason_flags"] == (
        "Sudden Spike ↑, Festival/Event Impact, High Discount (25%), Weekend Effect, Rain Dampener ☔, "
        "Stockout Corrected, High Volatility ⚡, High Online Interest 🛒, Supplier Tariff Risk ⚠️"
    )
    assert scored["stockout_risk"] is True and scored["overstock_risk"] is False
    assert scored["stockout_probability"] == "High"
    assert scored["risk_severity"] == "🔴 Critical – Stockout"
