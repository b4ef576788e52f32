"""Volatility models: training them, and how well the ones in use forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.risk import risk_band
from tickwise.functions.times import epoch_day
from tickwise.operators import candles as C
from tickwise.operators.features import complete_features, feature_table
from tickwise.operators.scoring import FORECAST, score_tree_models
from tickwise.operators.training import TreeParameters, split_holdout, train_trees, with_target
from tickwise.plans.backfill import HORIZON_ROWS, decoded_topic_once, scored_series
from tickwise.plans.market import archive
from tickwise.schemas import FEATURE_COLUMNS, TREE_NODES
from tickwise.session import job_folder, materialize
from tickwise.sources.sinks import SnapshotStore, overwrite_partitions
from tickwise.sources.tables import read_or_empty, read_table

LEAST_EXAMPLES = 100


def labelled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged candle series with features and ``target``, the volatility
    of the 60 candles that follow each one."""
    series = feature_table(C.versions(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir)), keep_position=True)
    kept = materialize(series.select("symbol", "interval_start", "series_pos", *FEATURE_COLUMNS))
    return with_target(kept, "realized_vol_60", HORIZON_ROWS)


def replace_models(store: SnapshotStore, nodes: DataFrame) -> DataFrame:
    """Store node rows in place of the earlier models of their symbols; those
    of other symbols stay. Readers see the old table until the new one is
    complete. Returns the table as stored."""
    spark, current = nodes.sparkSession, store.latest_path()
    merged = materialize(nodes)
    if current:
        old = spark.read.schema(TREE_NODES).parquet(current)
        merged = merged.unionByName(old.join(merged.select("symbol").distinct(), "symbol", "left_anti"))
    return spark.read.schema(TREE_NODES).parquet(store.write(merged))


def run_training(spark: SparkSession, tables_dir: str, model_base: str, least: int = LEAST_EXAMPLES,
                 parameters: TreeParameters = TreeParameters()) -> DataFrame:
    """Train a model for every symbol with ``least`` training examples, store
    the models under ``model_base`` (a new snapshot in the form of the node
    table), and measure the stored models on each symbol's last fifth."""
    examples = split_holdout(labelled_series(spark, tables_dir).where(complete_features() & F.col("target").isNotNull()), HORIZON_ROWS)
    counts = examples.groupBy("symbol").agg(
        F.count(F.when(F.col("part") == "train", 1)).alias("train_examples"),
        F.count(F.when(F.col("part") == "holdout", 1)).alias("holdout_examples"),
        F.avg(F.when(F.col("part") == "train", F.col("target"))).alias("_mean"),
    ).where(F.col("train_examples") >= least)
    chosen = materialize(examples.join(counts, "symbol"))
    stored = replace_models(SnapshotStore(spark, model_base),
                            train_trees(chosen.where("part = 'train'"), parameters=parameters))
    scored = score_tree_models(chosen.where("part = 'holdout'"), stored)

    def rmse(forecast):
        return F.sqrt(F.avg((forecast - F.col("target")) ** 2))

    return scored.groupBy("symbol").agg(
        F.first("train_examples").alias("train_examples"), F.first("holdout_examples").alias("holdout_examples"),
        rmse(F.col("_mean")).alias("baseline_rmse"), rmse(F.col(FORECAST)).alias("model_rmse"))


def train_volatility_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train each symbol's volatility model on the merged candle series and
    report its error on held-out later candles beside that of a constant."""
    return run_training(spark, tables_dir, job_folder(spark, "train_volatility_models"))


def backtest_current_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, the error of the current models' forecasts against
    the volatility that followed. The naive forecast is that volatility stays."""
    scored = materialize(scored_series(spark, tables_dir, keep_position=True).select(
        "symbol", "interval_start", "series_pos", "realized_vol_60", FORECAST))
    error, naive = F.col(FORECAST) - F.col("realized"), F.col("realized_vol_60") - F.col("realized")
    finite = F.abs(F.col(FORECAST)) < float("inf")  # also false for NaN, which is above infinity
    used = with_target(scored, "realized_vol_60", HORIZON_ROWS, "realized").where(finite & F.col("realized").isNotNull())
    return used.groupBy("symbol", F.date_from_unix_date(epoch_day(F.col("interval_start")).cast("int")).alias("day")).agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(naive * naive)).alias("naive_rmse"),
        F.count(F.when(risk_band(F.col(FORECAST)) == risk_band(F.col("realized")), 1)).alias("band_hits"))


def fit_shared_model(examples: DataFrame, path: str) -> None:
    """Fit one linear model of ``target`` on the eight features of all symbols
    and store it at ``path``."""
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="inputs").transform(examples)
    model = LinearRegression(featuresCol="inputs", labelCol="target", predictionCol=FORECAST).fit(rows)
    model.write().overwrite().save(path)


def score_shared_model(features: DataFrame, path: str) -> DataFrame:
    """Add the stored shared model's forecast; null where a feature is missing."""
    rows = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="_inputs", handleInvalid="keep").transform(features)
    scored = LinearRegressionModel.load(path).setFeaturesCol("_inputs").transform(rows)
    return scored.withColumn(FORECAST, F.when(complete_features(), F.col(FORECAST))).drop("_inputs")


def run_shared_forecasts(spark: SparkSession, tables_dir: str, output_dir: str, run_id: str, cutoff: dt.datetime) -> DataFrame:
    """Train the shared model on everything known at ``cutoff``, keep it under
    ``output_dir/model``, and forecast the later candles of symbols without a
    model of their own into ``output_dir/forecasts``, replaced when ``run_id``
    runs again. Returns the stored forecasts of the run."""
    out, start = output_dir.rstrip("/"), int(cutoff.timestamp())
    series = feature_table(C.versions(archive(spark, tables_dir), decoded_topic_once(spark, tables_dir)), keep_position=True)
    kept = materialize(series.select("symbol", "interval_start", "series_pos", *FEATURE_COLUMNS))
    then = F.struct(F.col("realized_vol_60").alias("target"), F.col("interval_start").alias("known"))
    known = with_target(kept.withColumn("then", then), "then", HORIZON_ROWS, "later").where(F.col("later.known") < start)
    examples = materialize(known.where(complete_features() & F.col("later.target").isNotNull()).select(*FEATURE_COLUMNS, "later.target"))
    modelled = read_table(spark, tables_dir, "tree_nodes").select("symbol").distinct()
    open_rows = kept.where(F.col("interval_start") >= start).join(modelled, "symbol", "left_anti")
    if examples.isEmpty():
        scored = open_rows.withColumn(FORECAST, F.lit(None).cast("double"))
    else:
        fit_shared_model(examples, f"{out}/model")
        scored = score_shared_model(open_rows, f"{out}/model")
    overwrite_partitions(scored.select("symbol", "interval_start", FORECAST, risk_band(F.col(FORECAST)).alias("risk_signal"),
                                       F.lit(run_id).alias("run_id")), f"{out}/forecasts", ["run_id"])
    schema = f"symbol string, interval_start long, {FORECAST} double, risk_signal string, run_id string"
    return read_or_empty(spark, f"{out}/forecasts", schema).where(F.col("run_id") == run_id).drop("run_id")


def forecast_unmodelled_symbols(spark: SparkSession, tables_dir: str,
                                cutoff: dt.datetime = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Forecast candles from ``cutoff`` on for symbols that have no model, by
    one model trained on the earlier candles of all symbols."""
    return run_shared_forecasts(spark, tables_dir, job_folder(spark, "forecast_unmodelled_symbols"), "run", cutoff)
