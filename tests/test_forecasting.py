"""Forecasts beat simple baselines on weeks they have not seen, and errors and drift are what they claim."""

import datetime as dt
import random

from compare import data_root
from pyspark.sql import functions as F

from shelfcast.config import ModelConfig
from shelfcast.operators import drift
from shelfcast.operators.lags import daily_units
from shelfcast.plans import forecasting
from shelfcast.sources.tables import load_catalog


def test_next_week_beats_the_recent_mean(spark, scratch):
    tables = load_catalog(spark, data_root("sf0.01"))
    sales = tables["sales_history"]
    last = sales.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=7)
    hidden = dict(tables)
    hidden["sales_history"] = sales.filter(F.col("date") <= F.lit(cut))
    forecast = forecasting.next_week(spark, hidden, scratch)

    actual = daily_units(sales.filter(F.col("date") > F.lit(cut))).withColumnRenamed("units_sold", "actual")
    history = daily_units(hidden["sales_history"]).filter(F.col("date") > F.lit(cut - dt.timedelta(days=28)))
    baseline = history.groupBy("store_id", "product_id").agg(F.avg("units_sold").alias("baseline"))
    scored = (
        actual.filter(F.col("actual").isNotNull())
        .join(forecast, ["store_id", "product_id", "date"], "inner")
        .join(baseline, ["store_id", "product_id"], "left")
        .select(
            F.abs(F.col("actual") - F.col("predicted_units")).alias("model_err"),
            F.abs(F.col("actual") - F.coalesce(F.col("baseline"), F.lit(0.0))).alias("base_err"),
        )
    )
    errs = scored.agg(F.avg("model_err"), F.avg("base_err"), F.count(F.lit(1))).first()
    assert errs[2] > 200
    assert errs[0] < errs[1], f"model MAE {errs[0]} vs baseline MAE {errs[1]}"


def test_errors_per_product_of_made_up_forecasts(spark):
    day = lambda n: dt.date(2024, 3, n)
    actual = [(1, 10, day(1), 4), (1, 10, day(2), 6), (2, 10, day(1), 3), (3, 10, day(1), None), (1, 11, day(1), 5), (9, 12, day(1), 1)]
    forecast = [(1, 10, day(1), 5.0), (1, 10, day(2), 4.0), (2, 10, day(1), 3.5), (1, 11, day(1), 5.0)]
    found = forecasting.accuracy_by_product(
        spark.createDataFrame(actual, "store_id bigint, product_id bigint, date date, units_sold bigint"),
        spark.createDataFrame(forecast, "store_id bigint, product_id bigint, date date, predicted_units double"),
        spark.createDataFrame([(1, 10, 7.0)], "store_id bigint, product_id bigint, expected double"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (10, 3, 3, 3.5 / 3, 2, 1.5, 2.0), (11, 1, 1, 0.0, 0, None, None), (12, 1, 0, None, 0, None, None),
    ]


def test_backtest_covers_every_hidden_day(spark, scratch):
    tables = load_catalog(spark, data_root("sf0.001"))
    sales = tables["sales_history"]
    last = sales.agg(F.max("date")).first()[0]
    found = forecasting.backtest_by_product(spark, tables, scratch, ModelConfig(max_iter=3)).agg(F.sum("n_actual"), F.sum("n_scored")).first()
    hidden = daily_units(sales).filter((F.col("date") > F.lit(last - dt.timedelta(days=7))) & F.col("units_sold").isNotNull())
    assert found[0] == hidden.count() and 0 < found[1] <= found[0]


def test_time_holdout_scores_four_weeks(spark, scratch):
    tables = load_catalog(spark, data_root("sf0.001"))
    sales = tables["sales_history"].filter(F.col("units_sold").isNotNull())
    last = sales.agg(F.max("date")).first()[0]
    weeks = forecasting.time_holdout(spark, tables, scratch, ModelConfig(max_iter=3)).collect()
    start = lambda k: last - dt.timedelta(days=27 - 7 * k)
    assert [w.week_start for w in weeks] == [start(k) for k in range(4)]
    assert [w.n_rows for w in weeks] == [sales.filter(F.col("date").between(start(k), start(k) + dt.timedelta(days=6))).count() for k in range(4)]
    assert all(0 < w.mae <= w.rmse for w in weeks)


def test_drift_is_the_largest_gap_of_cumulative_shares(spark):
    pick = random.Random(5)
    rows = [(n % 4 == 0, float(pick.randrange(20)) + (n % 4 == 0), 1.0, float(n % 4 == 0)) for n in range(900)]
    table = spark.createDataFrame(rows, "now boolean, moved double, same double, apart double")
    found = {r.feature: r for r in drift.feature_drift(table, ["moved", "same", "apart"], "now").collect()}
    share = lambda side, v: sum(r[1] <= v for r in rows if r[0] == side) / sum(r[0] == side for r in rows)
    expected = max(abs(share(True, v) - share(False, v)) for v in {r[1] for r in rows})
    assert abs(found["moved"].drift - expected) < 1e-12
    assert (found["same"].drift, found["apart"].drift) == (0.0, 1.0)
    assert (found["apart"].n_history, found["apart"].n_recent, found["apart"].mean_recent) == (675, 225, 1.0)
    alone = drift.feature_drift(table.filter("now"), ["same"], "now").first()
    assert (alone.n_history, alone.mean_history, alone.drift) == (0, None, None)
    assert drift.feature_drift(table.filter("false"), ["same"], "now").first().n_recent == 0
