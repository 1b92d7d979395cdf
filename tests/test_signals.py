"""Price-check parsing, buy/sell rule and ledger upserts."""

import datetime as dt
import decimal

from panelspark.operators import signals as sg
from panelspark.schemas import TICKS_SCHEMA, TRANSACTION_SCHEMA

T0 = dt.datetime(2019, 7, 1, 14, 0, 0)


def _ticks(spark, bodies):
    rows = [(f"t{i}", "SYM", T0, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TICKS_SCHEMA)


def test_threshold_rule(spark):
    bodies = ['{"stock_price": 25, "qty": 1}', '{"stock_price": 50, "qty": 1}',
              '{"stock_price": "50.01", "qty": "2"}', '{"stock_price": 75.0, "qty": 3}']
    out = {r["tick_id"]: r["signal"] for r in sg.threshold_signal(_ticks(spark, bodies)).collect()}
    assert out == {"t0": "buy", "t1": "buy", "t2": "sell", "t3": "sell"}


def test_quarantine_reasons(spark):
    # Made-up message bodies for the test, including deliberately broken ones.
    bodies = [None, "", '{"stock_price": 5', "[1, 2]", "42", '{"qty": 3}', '{"stock_price": "n/a", "qty": 1}',
              '{"stock_price": 101, "qty": 1}', '{"stock_price": -1, "qty": 1}', '{"stock_price": 10}',
              '{"stock_price": 10, "qty": 0}', '{"stock_price": 10, "qty": 2.5}', '{"stock_price": 10, "qty": "x"}',
              '{"stock_price": true, "qty": 1}', '{"stock_price": 10, "qty": "7"}']
    reasons = {r["tick_id"]: r["reason"] for r in sg.quarantine_bad_ticks(_ticks(spark, bodies)).collect()}
    assert reasons == {
        "t0": "unparsable", "t1": "unparsable", "t2": "unparsable", "t3": "unparsable", "t4": "unparsable",
        "t5": "bad_price", "t6": "bad_price", "t7": "bad_price", "t8": "bad_price",
        "t9": "bad_qty", "t10": "bad_qty", "t11": "bad_qty", "t12": "bad_qty", "t13": "bad_price",
    }
    tx = sg.to_transactions(_ticks(spark, bodies)).collect()
    assert [(r["Id"], r["Type"], r["Price"], r["Quantity"]) for r in tx] == [("t14", "buy", decimal.Decimal("10.0000"), 7)]


def test_redelivery_counts_once_with_earliest_arrival(spark):
    body = '{"stock_price": 61.8, "qty": 9}'
    rows = [("x", "S", T0, T0 + dt.timedelta(hours=2), body), ("x", "S", T0, T0 + dt.timedelta(seconds=1), body),
            ("y", "S", T0, T0, "{bad")]
    ticks = spark.createDataFrame(rows, TICKS_SCHEMA)
    assert sg.to_transactions(ticks).count() == 1
    bad = sg.quarantine_bad_ticks(spark.createDataFrame(rows + [("y", "S", T0, T0 - dt.timedelta(1), "{bad")], TICKS_SCHEMA))
    assert bad.collect()[0]["received_at"] == T0 - dt.timedelta(1)


def test_price_rounds_to_four_decimals(spark):
    tx = sg.to_transactions(_ticks(spark, ['{"stock_price": "47.123456", "qty": 1}'])).collect()
    assert tx[0]["Price"] == decimal.Decimal("47.1235")


def test_upsert_replaces_by_id_and_is_idempotent(spark):
    def tx(i, price):
        return (str(i), "buy", decimal.Decimal(price), 1, T0, "S")

    ledger = spark.createDataFrame([tx(1, "1"), tx(2, "2")], TRANSACTION_SCHEMA)
    new = spark.createDataFrame([tx(2, "20"), tx(3, "3")], TRANSACTION_SCHEMA)
    once = sg.upsert_transactions(ledger, new)
    twice = sg.upsert_transactions(once, new)
    got = sorted((r["Id"], str(r["Price"])) for r in twice.collect())
    assert got == [("1", "1.0000"), ("2", "20.0000"), ("3", "3.0000")]
    assert sorted(once.collect()) == sorted(twice.collect())
