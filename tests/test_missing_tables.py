"""Runs with side tables missing, and with the optional signals present."""

import datetime as dt
import os
import shutil

from builders import table, worked_catalog
from compare import diff

from shelfcast.operators import feedback
from shelfcast.plans import  scoring

K = {"date": dt.date(2024, 1, 6), "store_id": 1, "product_id": 10}


def test_optional_signals_change_prices_demand_and_bias(spark):
    tables = worked_catalog(spark)
    plain = scoring.stand_in_scored(tables).first()
    tables["price_history"] = table(spark, "price_history", [dict(K, value=1.0), dict(K, value=0.0)])
    tables["realtime_signals"] = table(spark, "realtime_signals", [dict(K, value=0.71)])
    review = table(spark, "forecast_review", [dict(K, value=0.75), dict(K, date=None, value=0.25), dict(K, date=dt.date(2023, 1, 1), value=0.8)])
    bias = feedback.reviewer_bias(feedback.review_corrections(review))
    lively = scoring.score_panel(scoring.stand_in_prediction(scoring.wide_rows(tables)), bias).first()
    assert (plain.regular_price, round(lively.regular_price, 9)) == (100.0, 120.0)
    assert abs(lively.adjusted_demand - (plain.adjusted_demand * 1.3 + 4.0)) < 1e-9
    assert abs(lively.recommended_inventory - plain.recommended_inventory * 1.3) < 1e-9
