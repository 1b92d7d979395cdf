"""Backtests with each request's own settings, the trading profit and the reading of score files,
on small rows made up for the tests."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.operators import baseline, metrics, portfolio, requested, signals
from panelspark.schemas import TRANSACTION_SCHEMA
from panelspark.sources import files

DAY = dt.date(2020, 1, 1)
SEED = 42


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def tables(spark):
    returns = [(math.sin(7 * d + 3 * s) / 10 if (d + s) % 5 else None, day(d), f"S{s}") for d in range(6) for s in range(7)]
    members = [("all", f"S{s}") for s in range(7)] + [("few", "S1"), ("few", "S2"), ("few", "S3"), ("few", "GONE")]
    scores = [("m1", day(d), f"S{s}", math.cos(5 * d + s), dt.datetime(2020, 2, 1)) for d in range(2, 6) for s in range(6)]
    scores += [("m1", day(3), "S0", 9.0, dt.datetime(2020, 2, 2)), ("m1", day(4), "S1", float("nan"), dt.datetime(2020, 2, 2))]
    requests = [("r1", "m1", "all", day(0), 2, True, 3), ("r2", "m2", "few", day(1), 1, True, 2),
                ("r3", "m3", "all", day(3), 2, True, 1), ("r4", "m4", "all", day(0), 2, False, 5),
                ("r5", "m5", "few", day(0), 2, True, None), ("r6", "m6", "all", day(99), 2, True, 2)]
    return (
        spark.createDataFrame(requests, "request_id string, model_id string, universe string, backtest_period date, "
                              "number_of_stocks int, random_backtest boolean, n_simulations int"),
        spark.createDataFrame(members, "universe string, Symbol string"),
        spark.createDataFrame(returns, "Log_Return double, Date date, Symbol string"),
        spark.createDataFrame(scores, "model_id string, score_date date, symbol string, score double, scored_at timestamp"),
    )


def values(rows):
    return {r["Metrics"]: [None if r[s] is None else round(r[s], 9) for s in ("LongOnly", "LongTheShort", "LongShort")] for r in rows}


def test_each_request_gets_the_backtest_it_would_get_alone(spark, tables):
    requests, members, returns, scores = tables
    (_, real), (curves, simul) = requested.request_backtests(*tables, SEED)
    real, simul = real.collect(), simul.collect()
    assert {r.request_id for r in real} == {"r1"}
    assert {r.request_id for r in simul} == {"r1", "r2", "r3"}
    assert {r.backtest_start for r in real} == {day(2)}  # the model's first score is later than the asked start

    market = returns.where(F.col("Date") >= F.lit(day(2)))
    attached = portfolio.attach_scores(market, portfolio.latest_scores(scores))
    alone = metrics.metrics_table(portfolio.equity_curves(portfolio.leg_returns(attached, 2)))
    assert values(real) == values(alone.collect())

    for name, universe, start, stocks, runs in (("r1", "all", 2, 2, 3), ("r2", "few", 1, 1, 2), ("r3", "all", 3, 2, 1)):
        own = members.where(F.col("universe") == universe).select("Symbol")
        market = returns.join(own, "Symbol").where(F.col("Date") >= F.lit(day(start)))
        _, alone = baseline.random_baseline(market, stocks, runs, SEED)
        assert values([r for r in simul if r.request_id == name]) == values(alone.collect())
    assert curves.where("request_id = 'r1'").select("Simulation").distinct().count() == 3


def test_only_rows_that_a_run_can_pick_are_ranked(spark):
    market = spark.createDataFrame([("all", day(d), f"S{s:02}", s / 100) for d in range(2) for s in range(40)],
                                   "universe string, Date date, Symbol string, Log_Return double")
    runs = spark.createDataFrame([("all", 3, 2)], "universe string, _runs int, _blocks long")
    near = baseline.picks_within_reach(market, "universe", runs, 2, SEED)
    assert near.count() == 2 * 3 * 2 * 4  # dates, runs, blocks, and two rows from either end
    legs = lambda rows: {tuple(r) for r in portfolio.leg_returns(rows, 2, ("Simulation", "Date"), baseline.random_orders(SEED)).collect()}
    assert legs(near) == legs(baseline.with_runs(market, 3))


def test_requests_with_equal_settings_share_their_random_runs(spark, tables):
    _, *rest = tables
    many = [(f"r{i}", f"m{i + 10}", "all", day(3), 2, True, 1 + i % 3) for i in range(40)]
    requests = spark.createDataFrame(many, tables[0].schema)
    _, (curves, averaged) = requested.request_backtests(requests, *rest, SEED)
    assert averaged.count() == 40 * 3
    got = curves.groupBy("request_id").agg(F.count("*").alias("rows"), F.countDistinct("Simulation", "Date").alias("points")).collect()
    assert {(r.request_id, r.rows, r.points) for r in got} == {(f"r{i}", 3 * (1 + i % 3), 3 * (1 + i % 3)) for i in range(40)}
    tasks = curves.withColumn("task", F.spark_partition_id()).groupBy("model_id").agg(F.countDistinct("task").alias("tasks"))
    assert tasks.agg(F.max("tasks")).first()[0] == 1
    assert curves.select("Simulation", "Date", "LongShort").distinct().count() == 3 * 3


def test_no_requests_give_no_backtests(tables):
    requests, *rest = tables
    (_, real), (_, simul) = requested.request_backtests(requests.where("false"), *rest, SEED)
    assert real.count() == simul.count() == 0


def test_latest_score_wins_and_nan_is_missing(tables):
    _, _, returns, scores = tables
    got = {(r.Date, r.Symbol): r.Score for r in portfolio.attach_scores(returns, portfolio.latest_scores(scores)).collect()}
    assert got[day(3), "S0"] == 9.0
    assert got[day(4), "S1"] is None
    assert got[day(4), "S6"] is None and len(got) == 42


def test_profit_is_cash_and_the_position_at_the_latest_price(spark):
    at = lambda d, h: dt.datetime(2020, 1, d, h, tzinfo=dt.timezone.utc)
    rows = [("a", "buy", Decimal("10.5000"), 4, at(1, 9), "X"), ("b", "sell", Decimal("12.0000"), 1, at(1, 10), "X"),
            ("c", "sell", Decimal("20.0000"), 5, at(3, 23), "X"), ("d", "buy", Decimal("19.0000"), 1, at(3, 23), "X"),
            ("e", "buy", Decimal("1.0000"), 1, at(1, 0), None)]
    got = [tuple(r) for r in signals.daily_profit(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).orderBy("day").collect()]
    assert got == [("X", dt.date(2020, 1, 1), 4, 1, 3, Decimal("-30.0000"), Decimal("12.0000"), Decimal("6.0000")),
                   ("X", dt.date(2020, 1, 3), 1, 5, -1, Decimal("51.0000"), Decimal("19.0000"), Decimal("32.0000"))]


def test_score_files_cut_into_blocks_keep_their_line_order(spark, scratch):
    one, two = [i / 4 for i in range(300)], [-1.0, None, 2.5]
    for name, scores in (("part-0", one), ("part-1", two)):
        text = "\n".join("" if s is None else str(s) for s in scores) + "\n"
        spark.createDataFrame([(text[:-1],)], "value string").coalesce(1).write.text(f"{scratch}/scores/{name}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        assert spark.read.text(f"{scratch}/scores/*").rdd.getNumPartitions() > 2
        read = files.read_predictions(spark, f"{scratch}/scores/*")
        got = [(r.position, r.Score) for r in read.orderBy("position").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(one + two))
