"""Choosing one of several fitted models by its error on rows that it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.model import load_model, save_model
from panelspark.schemas import LABEL

SCORES = f"Date date, Symbol string, {LABEL} double, Score double, universe string"


def choose_models(errors: DataFrame) -> DataFrame:
    """One row per candidate of a universe, from its errors on each split (columns universe, algorithm, model_id,
    split, rmse and baseline_rmse): `chosen` marks the lowest validation error, ties by algorithm. The test error is
    shown for the chosen one only and has no part in the choice. Universes without rows to train on or to
    validate with are left out. A model whose error isn't a number has failed, which ends the job."""
    of = lambda split, error: F.max(F.when(F.col("split") == split, F.col(error)))
    found = errors.groupBy("universe", "algorithm", "model_id").agg(
        of("validation", "rmse").alias("validation_rmse"), of("validation", "baseline_rmse").alias("baseline_rmse"), of("test", "rmse").alias("test_rmse"))
    usable = F.when(F.isnan("validation_rmse") | (F.col("validation_rmse") == float("inf")),
                    F.raise_error(F.concat(F.lit("failed fit: "), "model_id")).cast("double")).otherwise(F.col("validation_rmse"))
    found = found.withColumn("validation_rmse", usable).where("validation_rmse is not null")
    best = Window.partitionBy("universe").orderBy("validation_rmse", "algorithm")  # one row for each learner
    return found.withColumn("chosen", F.row_number().over(best) == 1).withColumn("test_rmse", F.when(F.col("chosen"), F.col("test_rmse")))


def score_chosen(spark: SparkSession, compared: DataFrame, rows: DataFrame, models: str, path: str) -> DataFrame:
    """Store each universe's chosen model under `{path}/models/{universe}` and its scores of that universe's `rows`
    under `{path}/scores`, and return the scores: Date, Symbol, the return, Score and universe."""
    spark.createDataFrame([], SCORES).write.parquet(f"{path}/scores/universe=none")
    for universe, model_id in compared.where("chosen").select("universe", "model_id").collect():  # one for each universe
        model = load_model(f"{models}/{model_id}")
        save_model(model, f"{path}/models/{universe}")
        scored = model.transform(rows.where(F.col("universe") == universe)).select("universe", "Date", "Symbol", LABEL, "Score")
        scored.write.mode("append").partitionBy("universe").parquet(f"{path}/scores")
    return spark.read.schema(SCORES).parquet(f"{path}/scores")
