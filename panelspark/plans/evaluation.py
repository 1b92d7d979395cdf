"""Jobs that ask how good model scores really are: without look-ahead, over the whole market, and held over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import features as feat
from panelspark.operators import point_in_time as known
from panelspark.operators import portfolio as pf
from panelspark.operators import prepare as prep
from panelspark.operators import ranks, spells
from panelspark.plans import backtest
from panelspark.plans import defaults as D
from panelspark.plans.market import panel
from panelspark.session import materialize, work_dir
from panelspark.sources.tables import read_table


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's equity curves when every position uses only scores that already existed, to see what
    survives without look-ahead. Returns aren't imputed, since a mean would know the future."""
    returns = materialize(feat.log_returns(panel(spark, data_dir)).select("Date", "Symbol", prep.LABEL), "returns")
    landed = read_table(spark, data_dir, "model_scores")
    timed = known.known_from(landed, returns.select("Date").distinct())
    scored = materialize(known.attach_known_scores(
        prep.backtest_period(returns, D.BACKTEST_START), timed, backtest.score_model_ids(spark, data_dir)), "attached")
    curves = pf.equity_curves(pf.leg_returns(scored, D.STOCKS_PER_LEG, backtest.MODEL))
    counts = scored.groupBy(*backtest.MODEL).agg(F.count("Score").alias("scored_rows"))
    return counts.join(curves, list(backtest.MODEL))


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and date, how well the scores rank the whole market by realised return, not only the legs."""
    return ranks.rank_correlation(backtest.attached(spark, data_dir), "Score", prep.LABEL)


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each model holds a stock in a leg and what it returned meanwhile. The share of each leg that is
    replaced daily is written beside the spells."""
    market = backtest.market_data(spark, data_dir)
    scored = backtest.attached(spark, data_dir, market)
    long, short = pf.score_order()
    legs = pf.long_leg(scored, backtest.MODEL, long, D.STOCKS_PER_LEG).withColumn("leg", F.lit("long")).unionByName(
        pf.short_leg(scored, backtest.MODEL, short, D.STOCKS_PER_LEG, with_rank=False).withColumn("leg", F.lit("short")), allowMissingColumns=True)
    held = materialize(spells.held_dates(legs.drop("rank", "Score"), market.select("Date").distinct()), "held")
    root = work_dir(spark, "spells")
    spells.turnover(held).write.parquet(f"{root}/turnover")
    spells.holding_spells(held).write.parquet(f"{root}/spells")
    return spark.read.parquet(f"{root}/spells")
