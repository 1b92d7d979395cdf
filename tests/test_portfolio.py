"""Hand-worked backtest cases with one stock per leg, and portfolio properties."""

import datetime as dt
import hashlib
import math

import pytest

from panelspark.operators import baseline as rb
from panelspark.operators import metrics as mt
from panelspark.operators import portfolio as pf

D1, D2, D3 = dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 6)
SCORED = [
    ("m", D1, "A", 0.02, 0.9), ("m", D1, "B", 0.01, 0.5), ("m", D1, "C", -0.01, 0.1),
    ("m", D2, "A", -0.01, 0.2), ("m", D2, "B", 0.03, 0.8), ("m", D2, "C", 0.00, None),
    ("m", D3, "A", 0.01, 0.4),
]
SCHEMA = "model_id string, Date date, Symbol string, Log_Return double, Score double"


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.fixture()
def attached(spark):
    return spark.createDataFrame(SCORED, SCHEMA)


def test_legs(attached):
    legs = {r["Date"]: r for r in pf.leg_returns(attached, 1).collect()}
    assert close(legs[D1]["Longs"], 0.02) and close(legs[D1]["Shorts"], -0.01) and close(legs[D1]["LongShort"], 0.03)
    assert close(legs[D2]["Longs"], 0.03) and close(legs[D2]["Shorts"], 0.0)
    assert legs[D3]["LongShort"] == 0.0


def test_curves_and_metrics(attached):
    curves = pf.equity_curves(pf.leg_returns(attached, 1))
    points = {r["Date"]: r for r in curves.collect()}
    assert close(points[D1]["LongOnly"], 1.020201) and close(points[D1]["LongTheShort"], 0.990050)
    assert close(points[D2]["LongShort"], 1.061837)
    assert close(points[D3]["LongOnly"], 1.061837) and close(points[D3]["LongTheShort"], 1.0)
    metrics = {r["Metrics"]: r for r in mt.metrics_table(curves).collect()}
    assert close(metrics["Final-Equity"]["LongOnly"], 1.061837)
    assert close(metrics["Volatility"]["LongOnly"], 0.021643)
    assert close(metrics["Volatility"]["LongTheShort"], 0.005745)
    assert close(metrics["Sharpe"]["LongOnly"], 2.857150, 1e-5)
    assert close(metrics["Sharpe"]["LongShort"], 3.412912, 1e-5)
    assert close(metrics["Sharpe"]["LongTheShort"], 0.0)


def test_null_score_is_shorted_and_ranks(attached):
    bottom = {(r["Date"], r["Symbol"]): r["rank"] for r in pf.bottom_n(attached, 1).collect()}
    assert bottom[(D2, "C")] == 3
    top = {(r["Date"], r["Symbol"]): r["rank"] for r in pf.top_n(attached, 1).collect()}
    assert top == {(D1, "A"): 1, (D2, "B"): 1, (D3, "A"): 1}


def test_missing_return_breaks_point_not_curve(spark):
    legs = spark.createDataFrame(
        [("m", D1, 0.01, 0.0, 0.01), ("m", D2, None, 0.0, None), ("m", D3, 0.02, 0.0, 0.02)],
        "model_id string, Date date, Longs double, Shorts double, LongShort double")
    pts = {r["Date"]: r for r in pf.equity_curves(legs).collect()}
    assert pts[D2]["LongOnly"] is None
    assert close(pts[D3]["LongOnly"], math.exp(0.03))


def test_reject_empty_legs(attached):
    with pytest.raises(ValueError):
        pf.leg_returns(attached, 0)


def test_single_date_metrics_are_null(spark):
    curves = spark.createDataFrame([("m", D1, 1.01, 0.99, 1.02)],
                                   "model_id string, Date date, LongOnly double, LongTheShort double, LongShort double")
    m = {r["Metrics"]: r for r in mt.metrics_table(curves).collect()}
    assert m["Volatility"]["LongOnly"] is None and m["Sharpe"]["LongOnly"] is None


def test_random_order_hash_and_order(spark):
    assert hashlib.md5(b"42|1|2020-01-02|A").hexdigest() == "4488b5b1e0f9f90ff5f31a841935805a"
    market = spark.createDataFrame([(0.0, D1, s) for s in "ABC"], "Log_Return double, Date date, Symbol string")
    ranks = {r["Symbol"]: r["rank"] for r in rb.random_ranking(market, 1, 42).collect()}
    assert sorted(ranks, key=ranks.get) == ["B", "A", "C"]


def test_random_runs_do_not_depend_on_partitioning(spark):
    rows = [(0.001 * ((i * 7) % 13 - 6), dt.date(2020, 1, 1) + dt.timedelta(days=i // 30), f"S{i % 30:02d}")
            for i in range(600)]
    market = spark.createDataFrame(rows, "Log_Return double, Date date, Symbol string")
    one = sorted(rb.random_ranking(market.repartition(1), 3, 7).collect())
    many = sorted(rb.random_ranking(market.repartition(7), 3, 7).collect())
    assert one == many
    m1 = sorted(map(tuple, rb.per_run_metrics(market.repartition(1), 5, 3, 7).collect()))
    m7 = sorted(map(tuple, rb.per_run_metrics(market.repartition(5), 5, 3, 7).collect()))
    assert [r[:2] for r in m1] == [r[:2] for r in m7]
    for a, b in zip(m1, m7):
        for x, y in zip(a[2:], b[2:]):
            assert close(x, y, 1e-12)


def test_attach_by_position_pads_shorter_side(spark):
    from panelspark.operators.prepare import index_market_data

    market = spark.createDataFrame([(0.1, D1, "A"), (0.2, D1, "B"), (0.3, D2, "A")],
                                   "Log_Return double, Date date, Symbol string")
    indexed = index_market_data(market)
    listed = spark.createDataFrame([("m", 0, 0.5)], "model_id string, Index long, Score double")
    paired = pf.attach_scores_by_position(indexed, listed)
    scores = {r["Index"]: r["Score"] for r in paired.collect()}
    assert scores == {0: 0.5, 1: None, 2: None}
