"""Score evaluation: against DuckDB statements, and laws on small rows made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelspark.operators import point_in_time, ranks, spells
from panelspark.plans import evaluation, evaluation_sql
from tests.support import assert_frames_match, data_dir, duckdb_frame

DAY = dt.date(2020, 1, 1)
SCORES = "model_id string, score_date date, symbol string, score double, scored_at timestamp"


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize(("name", "keys"), [
    ("point_in_time_backtest", ["model_id", "Date"]), ("score_rank_correlation", ["model_id", "Date"]),
    ("holding_spells", ["model_id", "leg", "Symbol", "first_date"])])
def test_query_matches_statement(spark, name, keys):
    folder = data_dir("odd")
    found = getattr(evaluation, name)(spark, folder).toPandas()
    assert_frames_match(found, duckdb_frame(folder, getattr(evaluation_sql, name.upper())), keys, rtol=1e-7, atol=1e-9)


def known(spark, market, scores):
    timed = point_in_time.known_from(spark.createDataFrame(scores, SCORES), market.select("Date").distinct())
    return {(r.model_id, r.Date, r.Symbol): r.Score for r in point_in_time.attach_known_scores(market, timed, ["m"]).collect()}


def test_only_scores_written_in_time_count(spark):
    dates = [0, 1, 2, 5, 6]  # days 3 and 4 have no market
    market = spark.createDataFrame([(0.1, day(d), s) for d in dates for s in ("A", "B")], "Log_Return double, Date date, Symbol string")
    at = lambda n, hour=12: dt.datetime.combine(day(n), dt.time(hour))
    scores = [("m", day(0), "A", 1.0, at(0)), ("m", day(1), "A", 2.0, at(2)), ("m", day(1), "A", 3.0, at(3)), ("m", day(-9), "B", 4.0, at(-5)),
              ("m", day(2), "B", math.nan, at(2)), ("m", day(2), "B", None, at(9)), ("m", day(0), "GONE", 5.0, at(0))]
    first = known(spark, market, scores)
    assert [first["m", day(d), "A"] for d in dates] == [None, 1.0, 1.0, 2.0, 3.0]
    assert [first["m", day(d), "B"] for d in dates] == [None, 4.0, 4.0, None, None]
    later = known(spark, market, [*scores, ("m", day(0), "A", 9.0, at(5)), ("m", day(4), "B", 9.0, at(5))])
    assert all(first[k] == later[k] for k in first if k[1] <= day(5)) and later["m", day(6), "B"] == 9.0


def test_rank_correlation_depends_on_order_alone(spark):
    rows = [("m", day(d), round(math.sin(7 * k + d), 1), math.cos(k * k) if k % 9 else None) for d in range(3) for k in range(60)]
    rows += [("m", day(5), float(k), -1.0 / (k + 1)) for k in range(9)] + [("m", day(6), 1.0, 2.0), ("m", day(7), 1.0, 2.0), ("m", day(7), 1.0, 3.0)]
    table = spark.createDataFrame(rows, "model_id string, Date date, x double, y double")
    first = {r.Date: r for r in ranks.rank_correlation(table, "x", "y").collect()}
    raised = ranks.rank_correlation(table.withColumn("x", F.exp(F.col("x") * 3) - 1), "x", "y").collect()
    assert {r.Date: r.rank_correlation for r in raised} == {k: r.rank_correlation for k, r in first.items()}
    assert first[day(5)].rank_correlation == 1.0 and first[day(6)].rank_correlation is None and first[day(7)].rank_correlation is None
    for d in range(3):
        own = table.where(F.col("Date") == F.lit(day(d))).dropna().toPandas()
        assert math.isclose(first[day(d)].rank_correlation, own["x"].rank().corr(own["y"].rank()), rel_tol=1e-9)


def test_spells_rebuild_the_legs(spark):
    dates = [0, 1, 4, 5, 6, 8]
    rows = [("m", leg, day(d), f"S{s}", 0.5 if s else None) for leg in ("long", "short") for n, d in enumerate(dates) for s in range(4) if (n * s + len(leg)) % 3]
    legs = spark.createDataFrame(rows, "model_id string, leg string, Date date, Symbol string, Log_Return double")
    held = spells.held_dates(legs, spark.createDataFrame([(day(d),) for d in dates], "Date date"))
    rebuilt = []
    for r in spells.holding_spells(held).collect():
        inside = [day(d) for d in dates if r.first_date <= day(d) <= r.last_date]
        assert len(inside) == r.dates and (r.log_return is None or math.isclose(r.log_return, 0.5 * r.dates))
        rebuilt += [(r.model_id, r.leg, d, r.Symbol) for d in inside]
    assert sorted(rebuilt) == sorted(r[:4] for r in rows)
    changed = {(r.leg, r.Date): r.turnover for r in spells.turnover(held).collect()}
    for (leg, date), share in changed.items():
        place = dates.index((date - DAY).days)
        own = {r[3] for r in rows if r[1:3] == (leg, date)}
        before = {r[3] for r in rows if place and r[1:3] == (leg, day(dates[place - 1]))}
        assert math.isclose(share, len(own - before) / len(own))
