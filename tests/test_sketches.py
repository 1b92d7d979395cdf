"""Distinct counts of periods from stored sketches, on messages made up for the test."""

import datetime as dt
import random

from panelspark.operators import sketches


def test_periods_are_estimated_and_counted_exactly(spark):
    rng, start = random.Random(2), dt.datetime(2020, 1, 1, 5)
    rows = [(f"t{rng.randrange(9000)}", rng.choice([None, *(f"S{k}" for k in range(40))]), start + dt.timedelta(days=rng.choice([0, 1, 2, 9, 10, 45, 46]), hours=rng.randrange(19)))
            for _ in range(12_000)]
    table = spark.createDataFrame(rows, "tick_id string, symbol string, event_ts timestamp")
    daily = sketches.daily_sketches(table)
    again = sketches.daily_sketches(table.unionByName(table))
    found = {r.day: r for r in sketches.period_counts(daily).collect()}
    assert {k: tuple(r) for k, r in found.items()} == {r.day: tuple(r) for r in sketches.period_counts(again).collect()}
    exact = {c: {r.day: r.exact for r in sketches.exact_period_count(table, c).collect()} for c in ("symbol", "tick_id")}
    assert sorted(found) == sorted({r[2].date() for r in rows})
    for day, r in found.items():
        inside = [x for x in rows if day - dt.timedelta(days=29) <= x[2].date() <= day]
        for column, estimate, values in (("symbol", r.symbols, {x[1] for x in inside} - {None}), ("tick_id", r.messages, {x[0] for x in inside})):
            assert exact[column][day] == len(values) and abs(estimate - len(values)) <= 0.05 * len(values)
