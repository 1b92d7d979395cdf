"""Backtests with the settings of each training request, all requests in one query.

Random picks depend on the universe, the run and the date, not on the request. They are
ranked once per universe. Requests with the same universe, stocks per leg and start share the curves
and metrics of their random runs, and each takes as many runs as it asks for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.baseline import picks_within_reach, random_orders
from panelspark.operators.metrics import average_metrics, metrics_table
from panelspark.operators.portfolio import equity_curves, latest_scores, leg_returns_from, long_leg, score_order
from panelspark.schemas import STRATEGIES
from panelspark.session import materialize

REQUEST = ("request_id", "model_id", "backtest_start")
#: What the random runs of a request depend on.
SETTING = ("universe", "number_of_stocks", "backtest_start")
#: Stocks of one date that are put in order together.
BLOCK = 10_000
#: Requests that read one copy of their shared curves, and random runs that a task hands out to them, about.
SHARING, RUNS_PER_TASK = 16, 500


def _legs(rows: DataFrame, group: Sequence[str], orders, most: int, settings: DataFrame, on: str,
          by: Sequence[str]) -> DataFrame:
    """Leg returns per `by`: each group's first rows under either order, as many as its settings ask for."""
    sides = [long_leg(rows, group, order, most).join(settings, on).where("rank <= number_of_stocks") for order in orders]
    return leg_returns_from(*sides, by)


def request_backtests(requests: DataFrame, members: DataFrame, returns: DataFrame, model_scores: DataFrame,
                      seed: int) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Curves and metrics of each request's model, then of its random runs (metrics averaged).

    `requests`: request_id, model_id, universe, backtest_period (date), number_of_stocks,
    random_backtest, n_simulations. `members`: distinct universe and Symbol. `returns`:
    Log_Return, Date, Symbol. A backtest starts on the asked date or, if later, on
    the model's first score date. Only models with scores have curves of their own; random
    runs need random_backtest and at least one simulation."""
    first = model_scores.groupBy("model_id").agg(F.min("score_date").alias("_first"))
    requests = materialize(
        requests.join(first, "model_id", "left")
        .withColumn("backtest_start", F.greatest("backtest_period", "_first"))
        .withColumn("scored", F.col("_first").isNotNull())
        .withColumn("runs", F.when(F.col("random_backtest") & (F.col("n_simulations") >= 1), F.col("n_simulations")).otherwise(0)),
        "requests")
    earliest, stocks = requests.agg(F.min("backtest_start"), F.max("number_of_stocks")).first()
    used = requests.where("scored or runs > 0").select("universe").distinct()
    market = materialize(returns.where(F.col("Date") >= F.lit(earliest)).join(members.join(used, "universe"), "Symbol"), "market")

    asked = requests.where("scored").select(*REQUEST, "universe", "number_of_stocks")
    scored = market.join(asked.drop("number_of_stocks"), "universe").where("Date >= backtest_start").join(
        latest_scores(model_scores), ["model_id", "Date", "Symbol"], "left")
    legs = _legs(materialize(scored, "attached"), ("request_id", "Date"), score_order(), stocks or 1,
                 asked.select("request_id", "number_of_stocks"), "request_id", (*REQUEST, "Date"))
    real = materialize(equity_curves(legs, by=REQUEST), "curves")

    asked = requests.where("runs > 0").select(*REQUEST, "universe", "number_of_stocks", "runs")
    per_universe = asked.groupBy("universe").agg(F.max("runs").alias("_runs")).join(
        members.groupBy("universe").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks")), "universe")
    rows = materialize(picks_within_reach(market, "universe", per_universe, stocks or 1, seed), "random-picks")
    shared = ("universe", "number_of_stocks", "Simulation", "Date")
    legs = materialize(_legs(rows, ("universe", "Simulation", "Date"), random_orders(seed), stocks or 1,
                             asked.select("universe", "number_of_stocks").distinct(), "universe", shared), "random-legs")
    settings = asked.groupBy(*SETTING).agg(F.max("runs").alias("runs"), F.ceil(F.count(F.lit(1)) / SHARING).alias("_copies"))
    own = legs.join(settings.drop("_copies"), ["universe", "number_of_stocks"]).where("Simulation <= runs and Date >= backtest_start")
    curves = materialize(equity_curves(own, by=(*SETTING, "Simulation")), "random-curves")
    per_run = asked.join(metrics_table(curves, by=(*SETTING, "Simulation")), list(SETTING)).where("Simulation <= runs")
    averaged = materialize(average_metrics(per_run, by=REQUEST), "random-metrics")
    return (real, metrics_table(real, by=REQUEST)), (hand_out(curves, asked, settings), averaged)


def hand_out(curves: DataFrame, asked: DataFrame, settings: DataFrame) -> DataFrame:
    """The shared `curves` once for each request that asks for them. All rows of a model come from one task: a few copies
    of the curves are moved, each for some of the requests, instead of the rows of every request."""
    tasks = 1 + (asked.agg(F.sum("runs")).first()[0] or 0) // RUNS_PER_TASK
    keys = [*SETTING, "_copy"]
    copies = curves.join(settings.drop("runs"), list(SETTING)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))).repartition(tasks, *keys)
    takers = asked.join(settings.drop("runs"), list(SETTING)).withColumn("_copy", F.pmod(F.xxhash64("model_id"), F.col("_copies")))
    return copies.drop("_copies").join(takers.drop("_copies").repartition(tasks, *keys), keys).where("Simulation <= runs").select(
        *REQUEST, "Simulation", "Date", *STRATEGIES)
