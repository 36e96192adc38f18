"""Model jobs: sampling, splitting, training, scoring and evaluation, each ``(spark, root) -> DataFrame``.

Training is the slow step, so a fitted model is saved under the shared work
folder with a fingerprint of its inputs (table files, their sizes and
modification times, and the model settings).  Later jobs over the same
inputs load that model instead of refitting; any change to the inputs or
settings gives a new fingerprint and a fresh fit.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_MODEL, DEFAULT_RULES, ModelConfig
from shelfcast.operators import drift
from shelfcast.operators import model as model_ops
from shelfcast.plans import forecasting, scoring, training
from shelfcast.plans.panel import build_feature_matrix as _feature_matrix
from shelfcast.plans.scoring_jobs import all_tables, run_folder
from shelfcast.sources.schemas import FEATURES, KEY
from shelfcast.sources.tables import input_version, read_table


def _fingerprint(spark: SparkSession, root: str, tag: str, cfg: ModelConfig) -> str:
    """Hash of the input file listing and the settings.

    Files are told apart by path, size and modification time; their contents
    are not read.
    """
    parts = [tag, repr(cfg), repr(DEFAULT_RULES)]
    parts.append(input_version(spark, root))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _model_folder(spark: SparkSession, root: str, tag: str, cfg: ModelConfig) -> str:
    return f"{run_folder(spark, root, 'models')}/{tag}-{_fingerprint(spark, root, tag, cfg)}"


_FIT_LOCK = threading.Lock()


def demand_model(spark: SparkSession, root: str, cfg: ModelConfig = DEFAULT_MODEL) -> training.TrainedModel:
    """The demand model of these inputs: loaded when already saved, else fitted and saved.

    Jobs running in parallel threads of one application wait for a single
    fit instead of fitting the same model twice.
    """
    with _FIT_LOCK:
        return _demand_model(spark, root, cfg)


def _demand_model(spark: SparkSession, root: str, cfg: ModelConfig) -> training.TrainedModel:
    folder = _model_folder(spark, root, "demand", cfg)
    try:
        model = model_ops.load_model(f"{folder}/model")
        split = spark.read.parquet(f"{folder}/training_sample")
        metrics = spark.read.parquet(f"{folder}/metrics")
        return training.TrainedModel(model, model_ops.feature_order(model), split, metrics, f"{folder}/model")
    except Exception as exc:  # nothing saved yet, or a partial folder: fit anew over it
        text = str(exc).lower()
        if "does not exist" not in text and "path_not_found" not in text:
            raise
    trained = training.train_demand_model(spark, all_tables(spark, root), folder, cfg)
    trained.metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    trained.metrics = spark.read.parquet(f"{folder}/metrics")
    return trained


def sample_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 200,000-row sample of sales rows, drawn without replacement."""
    sales = read_table(spark, root, "sales_history", with_order=True)
    return model_ops.sample_rows(sales, DEFAULT_MODEL.train_sample_rows, DEFAULT_MODEL.seed).drop("_ord")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows assigned to train (80%) or test (20%) by a seeded hash."""
    rows = training.labelled_rows(all_tables(spark, root))
    split = model_ops.split_rows(rows, DEFAULT_MODEL.test_fraction, DEFAULT_MODEL.seed)
    return split.select(*KEY, F.col("label").cast("long").alias("units_sold"), "split")


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and MAPE of the stand-in prediction against units sold."""
    sales = read_table(spark, root, "sales_history")
    pred = scoring.stand_in_prediction(sales.filter(F.col("units_sold").isNotNull()))
    return model_ops.forecast_metrics(pred, "units_sold", "predicted_units").select("n", "mae", "rmse", "mape")


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or load) the demand model; one row of hold-out error."""
    return demand_model(spark, root).metrics.select("n_train", "n_test", "mae", "rmse", "mape")


def feature_importance_top15(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen features the demand model relies on most."""
    return model_ops.feature_importances(spark, demand_model(spark, root).model, 15)


def predict_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row scored by the demand model, clipped at 0."""
    model = demand_model(spark, root).model
    fm = _feature_matrix(all_tables(spark, root))
    return model_ops.predict(model, fm).select(*KEY, "predicted_units")


def score_from_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows scored by the model loaded from its saved folder, without refitting."""
    saved = demand_model(spark, root).path
    model = model_ops.load_model(saved)
    fm = _feature_matrix(all_tables(spark, root))
    return model_ops.predict(model, fm).select(*KEY, "predicted_units")


def model_scored_rows(spark: SparkSession, root: str, saved_model: str | None = None) -> DataFrame:
    """Every sales row scored by the demand model, then rules, feedback, labels and risk."""
    t = all_tables(spark, root)
    model = model_ops.load_model(saved_model) if saved_model else demand_model(spark, root).model
    predicted = model_ops.predict(model, scoring.wide_rows(t))
    return scoring.score_panel(predicted, scoring.bias_from_log(t.get("reviewer_edits")))


def score_demand_batch(spark: SparkSession, root: str, saved_model: str | None = None) -> DataFrame:
    """The daily run with the demand model: score, write the four outputs, return the dashboard.

    The model is the one that ``train_demand_model`` fits on these input files; it
    is fitted here if that has not been done.  ``saved_model`` names the folder of
    another model to use instead, such as last month's.
    """
    scored = model_scored_rows(spark, root, saved_model)
    out = scoring.write_outputs(spark, scored, run_folder(spark, root, "model_run"))
    return out["dashboard"]


def boosting_iteration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out RMSE after each boosting round of the demand model."""
    trained = demand_model(spark, root)
    test = trained.split.filter(F.col("split") == "test")
    curve = model_ops.iteration_rmse(trained.model, test)
    return spark.createDataFrame(
        [(i + 1, float(r)) for i, r in enumerate(curve)], "trees int, rmse double"
    )


def time_based_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train on rows before the last four weeks, report error per hold-out week."""
    return forecasting.time_holdout(spark, all_tables(spark, root), run_folder(spark, root, "time_holdout"))


def next_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units forecast for each store-product pair for the seven days after the last sales date."""
    return forecasting.next_week(spark, all_tables(spark, root), run_folder(spark, root, "next_week"))


def forecast_accuracy_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Next-week forecast error per product on a back-test that hides the last seven days."""
    return forecasting.backtest_by_product(spark, all_tables(spark, root), run_folder(spark, root, "backtest"))


DRIFT_DAYS = 28


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model feature of the last four weeks has moved from all history before."""
    rows = _feature_matrix(all_tables(spark, root)).filter(F.col("date").isNotNull())
    last = read_table(spark, root, "sales_history").select(F.max("date")).scalar()
    recent = rows.withColumn("_recent", F.col("date") > F.date_sub(last, DRIFT_DAYS))
    return drift.feature_drift(recent, FEATURES, "_recent")
