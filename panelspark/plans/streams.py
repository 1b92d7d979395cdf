"""Streaming jobs over landed tables, run to completion with availableNow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import signals as sg
from panelspark.plans.modeling import fit_and_store, prepared
from panelspark.schemas import FEATURE_SCHEMA
from panelspark.session import work_dir
from panelspark.sources.tables import read_table
from panelspark.streaming import activity as ac
from panelspark.streaming import ledger as lg
from panelspark.streaming import refresh as rf
from panelspark.streaming import scoring as sc


def landed(data_dir: str, name: str) -> str:
    """A glob matching the landed file or folder of table `name`, as a stream source."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def trade_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the ledger from the existing items, stream every price check into
    it, and return the resulting ledger."""
    root = work_dir(spark, "ledger")
    lg.start_ledger(sg.ledger_items(read_table(spark, data_dir, "ledger")), f"{root}/ledger")
    query = lg.stream_transactions(spark, landed(data_dir, "trade_ticks"), f"{root}/ledger",
                                   f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return lg.read_ledger(spark, f"{root}/ledger")


def tick_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every price check into hourly activity and price ranges per stock and return them."""
    root = work_dir(spark, "hourly-activity")
    ac.stream_activity(spark, landed(data_dir, "trade_ticks"), f"{root}/hours", f"{root}/checkpoint").awaitTermination()
    return ac.read_activity(spark, f"{root}/hours")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled feature rows, then score them as a stream with the stored model."""
    root, dataset = prepared(spark, data_dir, "score-stream")
    fit_and_store(spark, root)
    dataset.select(*FEATURE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/scaled")
    query = sc.stream_scores(spark, f"{root}/scaled", f"{root}/model", f"{root}/stream_scores",
                             f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema("Date date, Symbol string, Score double").parquet(f"{root}/stream_scores")


def daily_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a feature table up to date from the landed quotes as a stream and
    return the table; it equals the feature job over all quotes seen."""
    root = work_dir(spark, "refresh")
    query = rf.stream_refresh(spark, landed(data_dir, "quotes"), f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return rf.read_refreshed_features(spark, f"{root}/state")
