"""Model jobs: fit on the train split, store, score, and backtest the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import expanding
from panelspark.operators import model as ml
from panelspark.operators import prepare as prep
from panelspark.plans import defaults as D
from panelspark.plans.market import minmax_scale, prepare_dataset, store_prices
from panelspark.operators import metrics as mt
from panelspark.operators import portfolio as pf
from panelspark.schemas import LABEL
from panelspark.session import materialize, work_dir
from panelspark.sources import files

SCORE_SCHEMA = "Date date, Symbol string, Score double"


def prepared(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    """Run the feature job into a fresh folder; return the folder and the split rows."""
    root = work_dir(spark, name)
    store_prices(spark, data_dir, f"{root}/prices")
    return root, prepare_dataset(spark, f"{root}/prices", root)


def fit_and_store(spark: SparkSession, root: str):
    """Fit on the train split read back through the manifest and store the model."""
    train = files.read_split(spark, f"{root}/splits", "train")
    model = ml.train_model(train)
    ml.save_model(model, f"{root}/model")
    return ml.load_model(f"{root}/model")


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root, _ = prepared(spark, data_dir, "model")
    return ml.coefficients(spark, fit_and_store(spark, root))


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    root, dataset = prepared(spark, data_dir, "model")
    return ml.split_errors(fit_and_store(spark, root), dataset)


def score_test_rows(spark: SparkSession, root: str, dataset: DataFrame) -> DataFrame:
    """Score the test rows with the stored model and store the scores by key."""
    model = ml.load_model(f"{root}/model")
    scored = ml.score(model, dataset.where(F.col("split") == "test"))
    scored.write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{root}/scores")


def test_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root, dataset = prepared(spark, data_dir, "scoring")
    fit_and_store(spark, root)
    return score_test_rows(spark, root, dataset)


def prices_to_metrics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quotes -> stored prices -> feature job -> model -> test scores ->
    backtest of those scores on the stored market data; real curves and metrics written."""
    root, dataset = prepared(spark, data_dir, "run")
    fit_and_store(spark, root)
    scores = score_test_rows(spark, root, dataset)
    market = prep.market_data(files.read_market_data(spark, f"{root}/market_data"), D.BACKTEST_START)
    rows = market.join(scores, ["Date", "Symbol"], "left").select("Date", "Symbol", LABEL, "Score")
    curves = pf.equity_curves(pf.leg_returns(rows, D.STOCKS_PER_LEG, ("Date",)), by=())
    files.write_results(mt.metrics_table(curves, by=()), curves, f"{root}/results", "real")
    return files.read_metrics(spark, f"{root}/results", "real")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model each year on all earlier rows, score the year that it has not seen, and trade those
    scores. One row per year; the scores are written by Date and Symbol, one folder per year."""
    rows = materialize(minmax_scale(spark, data_dir), "scaled")
    models = materialize(expanding.expanding_models(rows), "yearly-models")
    path = f"{work_dir(spark, 'walk-forward')}/scores"
    expanding.score_by_year(rows, models).select("Date", "Symbol", LABEL, "Score", "mean", "year").write.partitionBy("year").parquet(path)
    scored = spark.read.schema(f"Date date, Symbol string, {LABEL} double, Score double, mean double, year int").parquet(path)

    off = lambda guess: F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(guess), 2)))
    errors = scored.groupBy("year").agg(F.count(LABEL).alias("test_rows"), off("Score").alias("rmse"), off("mean").alias("baseline_rmse"))
    legs = pf.leg_returns(scored, D.STOCKS_PER_LEG, ("Date",)).withColumn("year", F.year("Date"))
    earned = legs.groupBy("year").agg(*[(F.exp(F.sum(leg)) - 1).alias(name) for leg, name in (
        ("Longs", "LongOnly"), ("Shorts", "LongTheShort"), ("LongShort", "LongShort"))])
    return models.select("year", "train_rows").join(errors, "year").join(earned, "year").select(
        "year", "train_rows", "test_rows", "rmse", "baseline_rmse", *mt.STRATEGIES)
