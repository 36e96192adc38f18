"""Forecasting beyond the published run: a time-based evaluation and a next-week forecast.

``time_holdout`` trains the demand model on rows before the last four weeks
and reports error per hold-out week, which says more than a random split
when the features are built from the label itself.

``next_week`` forecasts the seven days after the last sales date for every
store-product pair from features that are all known seven days ahead: units
sold 7 and 14 days before the target day, trailing means that end 7 days
before it, calendar fields, and the side tables (promotions, events, weather,
products) for the target day when present.  Daily units are first summed per
(store, product, date), so every window partition is bounded by the number
of calendar days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_MODEL, ModelConfig
from shelfcast.operators import clean, joins
from shelfcast.operators import model as model_ops
from shelfcast.operators.dedup import first_per_key
from shelfcast.operators.lags import daily_units
from shelfcast.plans import training
from shelfcast.sources.schemas import FEATURES, KEY, PAIR

HOLDOUT_DAYS = 28
HORIZON_DAYS = 7

# The next-week model is refitted often; fewer, equally deep trees keep it quick.
NEXT_WEEK_MODEL = replace(DEFAULT_MODEL, max_iter=100)


def _week_metrics(scored: DataFrame, cut) -> DataFrame:
    week = F.date_add(F.lit(cut), (F.floor(F.datediff("date", F.lit(cut)) / 7) * 7).cast("int"))
    y = F.col("label")
    err = y - F.col("prediction")
    return (
        scored.withColumn("week_start", week)
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.bround(F.avg(F.abs(err)), 3).alias("mae"),
            F.bround(F.sqrt(F.avg(err * err)), 3).alias("rmse"),
            F.bround(F.avg(F.try_divide(F.abs(err), F.nullif(F.abs(y), F.lit(0.0)))) * F.lit(100.0), 2).alias(
                "mape"
            ),
        )
        .orderBy("week_start")
    )


def time_holdout(spark: SparkSession, tables: dict, work: str, cfg: ModelConfig = DEFAULT_MODEL) -> DataFrame:
    """Per hold-out week: rows scored and MAE / RMSE / MAPE of the model fitted before the cut."""
    rows = training.labelled_rows(tables).filter(F.col("date").isNotNull())
    last = tables["sales_history"].agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "week_start date, n_rows bigint, mae double, rmse double, mape double")
    cut = last - dt.timedelta(days=HOLDOUT_DAYS - 1)
    split = training.sampled_split(spark, tables, work, cfg, before=cut)
    trained = training.fit_and_evaluate(spark, split, cfg, FEATURES, None, log_rounds=False)
    hold = rows.filter(F.col("date") >= F.lit(cut))
    scored = model_ops.predict(trained.model, hold, out="prediction")
    return _week_metrics(scored, cut)


NEXT_WEEK_FEATURES = [
    "lag_7",
    "lag_14",
    "mean_7_to_13",
    "mean_7_to_34",
    "lag_7_known",
    "lag_14_known",
    "history_known",
    "day_of_week",
    "month",
    "week_of_year",
    "discount_pct",
    "promo_flag",
    "impact_score",
    "avg_temp",
    "rainfall_mm",
    "is_rainy",
    "mrp",
    "lead_time_days",
    "shelf_life_days",
    "store_id_feature",
    "product_id_feature",
]


def _lagged(daily: DataFrame) -> DataFrame:
    """Trailing features per (pair, date) that only use days at least a week back."""
    day = F.unix_date("date")
    w = Window.partitionBy(*PAIR).orderBy(day)
    v = F.col("units")
    return daily.select(
        *PAIR,
        "date",
        "units",
        F.first(v).over(w.rangeBetween(-7, -7)).alias("lag_7"),
        F.first(v).over(w.rangeBetween(-14, -14)).alias("lag_14"),
        F.avg(v).over(w.rangeBetween(-13, -7)).alias("mean_7_to_13"),
        F.avg(v).over(w.rangeBetween(-34, -7)).alias("mean_7_to_34"),
    )


def _day_features(rows: DataFrame, tables: dict) -> DataFrame:
    """Calendar, promotion, event, weather and product fields for each (pair, date)."""
    d = F.col("date")
    df = rows.withColumn("day_of_week", F.weekday(d)).withColumn("month", F.month(d)).withColumn(
        "week_of_year", F.weekofyear(d)
    )
    promos = tables.get("promotions")
    if promos is not None:
        first = first_per_key(promos, KEY, ["discount_pct"])
        scale = clean.discount_scale(first)
        df = df.join(first.withColumn("discount_pct", F.col("discount_pct") * scale), KEY, "left")
        df = df.withColumn("promo_flag", F.coalesce((F.col("discount_pct") > 0).cast("int"), F.lit(0)))
    df = joins.join_store_city(df, tables["stores"])
    if tables.get("events_calendar") is not None:
        df = joins.join_events(df, tables["events_calendar"])
    if tables.get("weather") is not None:
        df = joins.join_weather(df, tables["weather"])
        df = df.withColumn(
            "is_rainy", F.coalesce(F.lower("weather_condition").isin("rain", "rainy", "heavy rain").cast("int"), F.lit(0))
        )
    if tables.get("products") is not None:
        df = joins.join_products(df, tables["products"])
    df = df.withColumn("store_id_feature", F.col("store_id").cast("double")).withColumn(
        "product_id_feature", F.col("product_id").cast("double")
    )
    df = (
        df.withColumn("lag_7_known", F.col("lag_7").isNotNull().cast("double"))
        .withColumn("lag_14_known", F.col("lag_14").isNotNull().cast("double"))
        .withColumn("history_known", F.col("mean_7_to_34").isNotNull().cast("double"))
    )
    for c in NEXT_WEEK_FEATURES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0.0))
    # Missing values become 0 next to their "known" indicators, so the trees can
    # tell an unknown lag from a lag of zero units.
    return df.select(
        *PAIR,
        "date",
        "units",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NEXT_WEEK_FEATURES],
    )


def next_week_rows(tables: dict, last: dt.date | None = None) -> tuple[DataFrame, DataFrame, object, int]:
    """History rows (with a label), the future rows to forecast, the last date and the history size.

    ``last`` is the day before the forecast week, by default the latest sales date.
    """
    daily = daily_units(tables["sales_history"]).withColumnRenamed("units_sold", "units")
    stats = daily.agg(F.max("date"), F.count("units")).first()
    last, labelled = last or stats[0], stats[1]
    pairs = tables["sales_history"].select(*PAIR).distinct()  # also those seen only on rows without a date
    future = pairs.select(
        *PAIR,
        F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), HORIZON_DAYS))).alias("date"),
        F.lit(None).cast("long").alias("units"),
    )
    feats = _day_features(_lagged(daily.unionByName(future)), tables)
    history = feats.filter(F.col("date") <= F.lit(last)).filter(F.col("units").isNotNull())
    ahead = feats.filter(F.col("date") > F.lit(last))
    return history, ahead, last, labelled


def fit_next_week(
    spark: SparkSession, history: DataFrame, work: str, cfg: ModelConfig = NEXT_WEEK_MODEL, total: int | None = None
):
    """Fit the next-week model on a seeded sample of history rows."""
    rows = history.withColumn("label", F.col("units").cast("double")).withColumn(
        "_ord", F.xxhash64(*PAIR, "date")
    )
    sample = model_ops.sample_rows(rows, cfg.train_sample_rows, cfg.seed, total=total)
    path = f"{work}/next_week_sample"
    sample.write.mode("overwrite").parquet(path)
    train = spark.read.parquet(path).select("label", *NEXT_WEEK_FEATURES).cache()
    model = model_ops.build_regressor(NEXT_WEEK_FEATURES, cfg).fit(train)
    train.unpersist()
    return model


def next_week(
    spark: SparkSession, tables: dict, work: str, cfg: ModelConfig = NEXT_WEEK_MODEL, last: dt.date | None = None
) -> DataFrame:
    """Forecast units for every pair and each of the seven days after the last sales date (or after ``last``)."""
    history, ahead, last, labelled = next_week_rows(tables, last)
    if last is None:
        return spark.createDataFrame([], "store_id bigint, product_id bigint, date date, predicted_units double")
    model = fit_next_week(spark, history, work, cfg, labelled)
    return model_ops.predict(model, ahead).select(*PAIR, "date", "predicted_units")


def accuracy_by_product(actual: DataFrame, forecast: DataFrame, baseline: DataFrame) -> DataFrame:
    """Forecast and baseline error per product.

    ``actual`` holds ``units_sold`` per store, product and date, ``forecast``
    ``predicted_units`` likewise, and ``baseline`` one ``expected`` per pair.  Days
    without a forecast are counted but not scored; the two errors are compared over
    the days that have both.
    """
    y = F.col("units_sold")
    error, base = F.abs(y - F.col("predicted_units")), F.abs(y - F.col("expected"))
    both = error.isNotNull() & base.isNotNull()
    rows = actual.filter(y.isNotNull()).join(forecast, [*PAIR, "date"], "left").join(baseline, PAIR, "left")
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_actual"),
        F.count(error).alias("n_scored"),
        F.avg(error).alias("mae"),
        F.count_if(both).alias("n_compared"),
        F.avg(F.when(both, error)).alias("compared_mae"),
        F.avg(F.when(both, base)).alias("baseline_mae"),
    )


def backtest_by_product(spark: SparkSession, tables: dict, work: str, cfg: ModelConfig = NEXT_WEEK_MODEL) -> DataFrame:
    """Hide the last seven days, forecast them, and report the error per product.

    The baseline repeats each pair's mean daily units over the 28 days before.
    """
    sales = tables["sales_history"]
    last = sales.agg(F.max("date")).first()[0]
    if last is None:
        return accuracy_by_product(
            daily_units(sales), daily_units(sales).withColumnRenamed("units_sold", "predicted_units"),
            sales.select(*PAIR, F.lit(0.0).alias("expected")),
        )
    cut = last - dt.timedelta(days=HORIZON_DAYS)
    known = {**tables, "sales_history": sales.filter(F.col("date") <= F.lit(cut))}
    next_week(spark, known, work, cfg, cut).write.mode("overwrite").parquet(f"{work}/forecast")
    daily = daily_units(sales)
    recent = daily.filter(F.col("date").between(F.lit(cut - dt.timedelta(days=27)), F.lit(cut)))
    baseline = recent.groupBy(*PAIR).agg(F.avg("units_sold").alias("expected"))
    return accuracy_by_product(daily.filter(F.col("date") > F.lit(cut)), spark.read.parquet(f"{work}/forecast"), baseline)
