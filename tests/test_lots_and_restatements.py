"""Matched lots and restated prices: against DuckDB statements, and brute force on small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from panelspark.operators import lots, restatements
from panelspark.schemas import PRICE_FIELDS, TRANSACTION_SCHEMA


def test_lots_are_matched_unit_by_unit(spark):
    rng, start, rows = random.Random(6), dt.datetime(2020, 1, 1), []
    for k in range(160):
        symbol = rng.choice(["A", "A", "A", "B", "ONLY_BOUGHT", None])
        kind = "buy" if symbol == "ONLY_BOUGHT" else rng.choice(["buy", "sell"])
        quantity = rng.choice([1, 2, 3, 5, 400, None, 0])
        rows.append((f"t{k}", kind, Decimal(rng.randrange(1000)) / 8, quantity, start + dt.timedelta(hours=rng.randrange(200)), symbol))
    expected = Counter()
    for symbol in ("A", "B"):
        own = sorted((r for r in rows if r[5] == symbol), key=lambda r: (r[4], r[0]))
        units = {kind: [r[0] for r in own if r[1] == kind for _ in range(r[3] or 0)] for kind in ("buy", "sell")}
        expected.update(zip(units["buy"], units["sell"]))
    found = lots.match_lots(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert {(r.buy_id, r.sell_id): r.quantity for r in found} == dict(expected) and len(found) == len(expected)
    by_id = {r[0]: r for r in rows}
    for r in found:
        buy, sell = by_id[r.buy_id], by_id[r.sell_id]
        assert r.profit == r.quantity * (sell[2] - buy[2]) and r.closed_at == max(buy[4], sell[4])


def test_changes_turn_each_download_into_the_next(spark):
    rng, first, bars, batches = random.Random(7), dt.date(2020, 1, 1), [], {}
    for number in range(4):
        for k in range(30):
            if rng.random() < 0.85:
                factor = 0.5 if number > 1 and k < 20 else 1.0
                values = (float(k + 1) * factor, *[float(k) if k % 7 else None] * 4, 10 * k + (number == 3 and k == 25))
                batches.setdefault(number, {})[first + dt.timedelta(days=k)] = values
                bars += [(first + dt.timedelta(days=k), "S", *values, f"b{number}", dt.datetime(2021, 1, 1 + number))] * rng.choice([1, 1, 2])
    fields = ", ".join(f"{c} {'bigint' if c == 'Volume' else 'double'}" for c in PRICE_FIELDS)
    table = spark.createDataFrame(bars, f"Date date, Symbol string, {fields}, batch_id string, fetched_at timestamp")
    compared = restatements.compare_batches(table).cache()
    ranges = restatements.changed_ranges(compared).collect()
    values = {(r.batch_id, r.Date): tuple(r[c] for c in PRICE_FIELDS) for r in compared.where("change in ('added', 'restated')").collect()}
    assert {r.batch_id for r in ranges} == {"b1", "b2", "b3"}
    for number in range(1, 4):
        rebuilt, both = dict(batches[number - 1]), sorted({*batches[number - 1], *batches[number]})
        for r in (r for r in ranges if r.batch_id == f"b{number}"):
            inside = [d for d in both if r.first_date <= d <= r.last_date]
            assert len(inside) == r.dates
            for d in inside:
                if r.change == "removed":
                    del rebuilt[d]
                else:
                    rebuilt[d] = values[r.batch_id, d]
        assert rebuilt == batches[number]
