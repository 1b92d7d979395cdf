"""Backtest jobs: model scores and random picks against realised returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import baseline as rb
from panelspark.operators import features as feat
from panelspark.operators import metrics as mt
from panelspark.operators import portfolio as pf
from panelspark.operators import prepare as prep
from panelspark.operators import requested
from panelspark.operators.numbering import row_positions
from panelspark.plans import defaults as D
from panelspark.plans.ingest import members
from panelspark.plans.market import market_data as computed_market_data, panel, realised_returns
from panelspark.plans.trading import accepted_requests
from panelspark.schemas import LABEL
from panelspark.session import materialize, work_dir
from panelspark.sources import files
from panelspark.sources.tables import read_table

MODEL = ("model_id", "Date")


def scores(spark: SparkSession, data_dir: str, start=None) -> DataFrame:
    """Latest scores per model, date and symbol; with `start`, earlier dates are not read."""
    landed = read_table(spark, data_dir, "model_scores")
    return pf.latest_scores(landed if start is None else landed.where(F.col("score_date") >= F.lit(prep.as_date(start))))


def score_model_ids(spark: SparkSession, data_dir: str) -> list[str]:
    return pf.model_ids(read_table(spark, data_dir, "model_scores"))


def market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's market rows, computed once and stored: every backtest reads
    them several times (legs, counts, runs) and must not redo the feature job."""
    return materialize(computed_market_data(spark, data_dir), "market")


def attached(spark: SparkSession, data_dir: str, market: DataFrame | None = None) -> DataFrame:
    """Market rows with each model's score, stored once for the two legs to read."""
    market = market_data(spark, data_dir) if market is None else market
    return materialize(pf.attach_scores(market, scores(spark, data_dir, D.BACKTEST_START),
                                        score_model_ids(spark, data_dir)), "attached")


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached(spark, data_dir)


def attach_scores_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, row i of the market rows (Index order) meets the model's i-th
    score in (Date, Symbol) order; the shorter side is padded with nulls."""
    market = prep.index_market_data(computed_market_data(spark, data_dir))
    ids = score_model_ids(spark, data_dir)
    listed = row_positions(scores(spark, data_dir), [F.col("Date").asc(), F.col("Symbol").asc()],
                           part="Date", partition_by=["model_id"], name="Index")
    return pf.attach_scores_by_position(market, listed, ids)


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.top_n(attached(spark, data_dir), D.STOCKS_PER_LEG)


def bottom_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.bottom_n(attached(spark, data_dir), D.STOCKS_PER_LEG)


def leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = pf.leg_returns(attached(spark, data_dir), D.STOCKS_PER_LEG, MODEL)
    return legs.select(*MODEL, "Longs", "Shorts", "LongShort")


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.equity_curves(pf.leg_returns(attached(spark, data_dir), D.STOCKS_PER_LEG, MODEL))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.metrics_table(equity_curves(spark, data_dir))


def final_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.final_equity(equity_curves(spark, data_dir))


def equity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.equity_volatility(equity_curves(spark, data_dir))


def equity_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.equity_sharpe(equity_curves(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and market date: market rows, rows with a score from the model,
    and the model's scores that date whose symbol has no market row."""
    market = market_data(spark, data_dir).select("Date", "Symbol")
    sc = scores(spark, data_dir, D.BACKTEST_START)
    per_date = market.groupBy("Date").agg(F.count(F.lit(1)).alias("market_rows"))
    matched = sc.join(market, ["Date", "Symbol"], "inner").groupBy(*MODEL).agg(
        F.count("Score").alias("scored_rows"))
    unmatched = sc.join(market, ["Date", "Symbol"], "left_anti").groupBy(*MODEL).agg(
        F.count(F.lit(1)).alias("unmatched_scores"))
    frame = pf.for_each_model(per_date, score_model_ids(spark, data_dir))
    out = frame.join(matched, list(MODEL), "left").join(unmatched, list(MODEL), "left")
    return out.select(
        *MODEL, "market_rows",
        F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
        F.coalesce("unmatched_scores", F.lit(0)).alias("unmatched_scores"),
    )


def run_backtest(market: DataFrame, score_table: DataFrame, n: int, ids) -> tuple[DataFrame, DataFrame]:
    """Scores attached by key to the market rows -> legs -> curves -> metrics."""
    legs = pf.leg_returns(materialize(pf.attach_scores(market, score_table, ids), "attached"), n, MODEL)
    curves = pf.equity_curves(materialize(legs, "legs"))  # ranked once for curves and metrics
    return curves, mt.metrics_table(curves)


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the market data, read it back with its schema, attach the scores by
    key, and write the real equity curves and metrics."""
    if D.STOCKS_PER_LEG < 1:
        raise ValueError("a portfolio leg needs at least one stock")
    root = work_dir(spark, "backtest")
    files.write_market_data(prep.index_market_data(computed_market_data(spark, data_dir)), f"{root}/market_data")
    stored = files.read_market_data(spark, f"{root}/market_data")
    market = prep.market_data(stored, D.BACKTEST_START)
    curves, metrics = run_backtest(market, scores(spark, data_dir, D.BACKTEST_START), D.STOCKS_PER_LEG,
                                   score_model_ids(spark, data_dir))
    files.write_results(metrics, curves, f"{root}/results", "real")
    return files.read_metrics(spark, f"{root}/results", "real", ("model_id",))


def random_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.random_ranking(market_data(spark, data_dir), D.RANDOM_RUNS, D.RANDOM_SEED)


def random_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.random_equity_curves(market_data(spark, data_dir), D.STOCKS_PER_LEG, D.RANDOM_RUNS,
                                   D.RANDOM_SEED)


def per_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.per_run_metrics(market_data(spark, data_dir), D.STOCKS_PER_LEG, D.RANDOM_RUNS,
                              D.RANDOM_SEED)


def random_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All run curves (with Simulation) and the run-averaged metrics, written under 'simul'."""
    root = work_dir(spark, "random-baseline")
    curves, averaged = rb.random_baseline(market_data(spark, data_dir), D.STOCKS_PER_LEG,
                                          D.RANDOM_RUNS, D.RANDOM_SEED)
    files.write_results(averaged, curves, f"{root}/results", "simul")
    return files.read_metrics(spark, f"{root}/results", "simul")


def model_vs_random(spark: SparkSession, data_dir: str) -> DataFrame:
    market = market_data(spark, data_dir)
    _, model = run_backtest(market, scores(spark, data_dir, D.BACKTEST_START), D.STOCKS_PER_LEG,
                            score_model_ids(spark, data_dir))
    _, random = rb.random_baseline(market, D.STOCKS_PER_LEG, D.RANDOM_RUNS, D.RANDOM_SEED)
    return mt.compare_metrics(model, random)


def volume_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long the most traded symbols and short the least traded each day, by the
    5-day traded value, on raw (not imputed) returns."""
    df = feat.rolling_sums(feat.currency_volume(feat.log_returns(panel(spark, data_dir))), horizons=(5,))
    rows = prep.backtest_period(df, D.BACKTEST_START).select(
        "Date", "Symbol", LABEL, F.col("Currency_Volume_5").alias("Score"))
    legs = pf.leg_returns(rows, D.STOCKS_PER_LEG, ("Date",))
    return pf.equity_curves(legs, by=())


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded return and Sharpe figure of each calendar year, per model and strategy, to see
    whether an edge is stable. Market rows reach back to each model's first score, and
    every year's curve starts afresh."""
    landed = read_table(spark, data_dir, "model_scores")
    started = materialize(landed.groupBy("model_id").agg(F.min("score_date").alias("_first")), "first-scores")
    earliest = started.agg(F.min("_first")).first()[0]
    rows = prep.market_data(realised_returns(spark, data_dir), earliest)
    scored = pf.attach_scores(rows, scores(spark, data_dir), score_model_ids(spark, data_dir))
    scored = materialize(scored.join(started, "model_id").where(F.col("Date") >= F.col("_first")), "attached")
    by = ("model_id", "year")
    legs = pf.leg_returns(scored, D.STOCKS_PER_LEG, MODEL).withColumn("year", F.year("Date"))
    curves = materialize(pf.equity_curves(legs, by=by), "curves")
    years = mt.curve_summary(curves, by).join(curves.groupBy(*by).agg(F.count(F.lit(1)).alias("dates")), list(by))
    strategies = F.inline(F.array(*[
        F.struct(F.lit(s).alias("strategy"), (F.col(f"final_{s}") - 1).alias("compounded_return"), F.col(f"sharpe_{s}").alias("sharpe"))
        for s in mt.STRATEGIES]))
    return years.select(*by, "dates", strategies).select(*by, "strategy", "dates", "compounded_return", "sharpe")


def requested_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each accepted request with its own universe, start, stocks per leg and random
    runs. Metrics and curves are also written, by model, under `real` and `simul`."""
    landed = read_table(spark, data_dir, "model_scores")
    listed = members(spark, data_dir).select("universe", "Symbol").distinct()
    real, simul = requested.request_backtests(
        accepted_requests(spark, data_dir), listed, realised_returns(spark, data_dir), landed, D.RANDOM_SEED)
    root = work_dir(spark, "requested")
    for prefix, (curves, metrics) in (("real", real), ("simul", simul)):
        files.write_results(metrics, curves, f"{root}/results", prefix, by=("model_id",), dealt=prefix == "simul")
    both = real[1].withColumn("prefix", F.lit("real")).unionByName(simul[1].withColumn("prefix", F.lit("simul")))
    return both.select("request_id", "model_id", "backtest_start", "prefix", "Metrics", *mt.STRATEGIES)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by the long-short Sharpe figure of their backtest, next to
    the seeded random-pick average: model_id, rank (1 = best, ties by model_id),
    sharpe, final_equity, random_sharpe, excess_sharpe."""
    market = market_data(spark, data_dir)
    _, model = run_backtest(market, scores(spark, data_dir, D.BACKTEST_START), D.STOCKS_PER_LEG,
                            score_model_ids(spark, data_dir))
    _, random = rb.random_baseline(market, D.STOCKS_PER_LEG, D.RANDOM_RUNS, D.RANDOM_SEED)
    wide = model.groupBy("model_id").agg(
        F.max(F.when(F.col("Metrics") == "Sharpe", F.col("LongShort"))).alias("sharpe"),
        F.max(F.when(F.col("Metrics") == "Final-Equity", F.col("LongShort"))).alias("final_equity"),
    )
    random_sharpe = random.where(F.col("Metrics") == "Sharpe").select(
        F.lit(1).alias("_one"), F.col("LongShort").alias("random_sharpe"))
    board = wide.withColumn("_one", F.lit(1)).join(F.broadcast(random_sharpe), "_one", "left").drop("_one")
    board = board.withColumn("excess_sharpe", F.col("sharpe") - F.col("random_sharpe"))
    ranked = row_positions(board, [F.col("sharpe").desc_nulls_last(), F.col("model_id").asc()], part="sharpe",
                           descending=True, name="_pos")
    return ranked.select("model_id", (F.col("_pos") + 1).alias("rank"), "sharpe", "final_equity",
                         "random_sharpe", "excess_sharpe")
