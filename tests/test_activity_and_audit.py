"""Hourly activity from a stream, and the audit of the ledger. Price checks and ledger items are made up for the test."""

import datetime as dt
import os

from panelspark.operators import audit
from panelspark.schemas import TICKS_SCHEMA, TRANSACTION_SCHEMA
from panelspark.streaming import activity

T0 = dt.datetime(2020, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def check(tick_id, minute, price, after_hours=0.0, symbol="A"):
    event = T0 + dt.timedelta(minutes=minute)
    return tick_id, symbol, event, event + dt.timedelta(hours=after_hours, seconds=1), f'{{"stock_price": {price}, "qty": 1}}'


def land(spark, folder, number, rows):
    """One file for each delivery, with modification times in order."""
    path = f"{folder}/part={number}"
    spark.createDataFrame(rows, TICKS_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_600_000_000 + number,) * 2)


DELIVERIES = [
    [check("t1", 1, 30), check("t2", 59, 40), check("t3", 60, 50), check("n1", 5, 9, symbol=None)],
    [check("t1", 1, 30, 5), check("t4", 10, 20, 6), check("t5", 11, 999, 6)],              # a repeat, a late one in time, a bad price
    [check("t2", 59, 40, 23), check("t6", 2, 1, 25), check("t6", 2, 1, 26), check("t1", 1, 30, 24.5)],  # three rows are too late
    [check("t7", 60 * 24 * 5, 60)],                                                          # days later, ids are forgotten
    [check("t8", 60 * 24 * 5 + 1, 70), check("t7", 60 * 24 * 5, 60, 1), check("t3", 60, 50, 24 * 5)],
]


def expected():
    rows = {}
    for tick_id, symbol, event, received, body in (r for d in DELIVERIES for r in d):
        own = rows.setdefault((symbol, event.replace(minute=0)), {"ids": set(), "prices": set(), "late": 0})
        price = float(body.split(": ")[1].split(",")[0])
        if received - event > dt.timedelta(hours=24):
            own["late"] += 1
            continue
        own["ids"].add(tick_id)
        if price <= 100:
            own["prices"].add((event, tick_id, price))
    found = []
    for (symbol, hour), own in rows.items():
        prices = [p for _, _, p in own["prices"]]
        found.append((symbol, hour.timestamp(), len(own["ids"]), min(prices, default=None), max(prices, default=None),
                      max(own["prices"])[2] if prices else None, own["late"]))
    return sorted(found, key=str)


def hours(spark, path):
    rows = activity.read_activity(spark, path).selectExpr("symbol", "double(unix_seconds(window_start))", "ticks", "low", "high", "last_price", "late_rows")
    return sorted([tuple(r) for r in rows.collect()], key=str)


def test_hours_are_the_same_in_one_batch_and_over_restarts(spark, scratch):
    for number, rows in enumerate(DELIVERIES):
        land(spark, f"{scratch}/all", number, rows)
        land(spark, f"{scratch}/landed", number, rows)
        # The stream stops after each delivery and starts again from its checkpoint.
        activity.stream_activity(spark, f"{scratch}/landed/*", f"{scratch}/hours", f"{scratch}/checkpoint", 1).awaitTermination()
    assert hours(spark, f"{scratch}/hours") == expected()
    query = activity.stream_activity(spark, f"{scratch}/all/*", f"{scratch}/once", f"{scratch}/checkpoint-once")
    query.awaitTermination()
    assert hours(spark, f"{scratch}/once") == expected()


def test_ids_are_forgotten_when_repeats_would_be_too_late(spark, scratch):
    for number, rows in enumerate(DELIVERIES):
        land(spark, f"{scratch}/landed", number, rows)
    query = activity.stream_activity(spark, f"{scratch}/landed/*", f"{scratch}/hours", f"{scratch}/checkpoint", 1)
    query.awaitTermination()
    remembered = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(remembered) >= 6 and remembered[-1] <= 2


def test_each_kind_of_finding(spark):
    at = lambda day: dt.datetime(2020, 3, day, 12)
    item = lambda i, day, quantity=1, symbol="A": (i, "buy", None, quantity, at(day), symbol)
    due = [item("same", 2), item("same-null", 2, symbol=None), item("other", 3, 5), item("gone", 4)]
    items = [item("same", 2), item("same-null", 2, symbol=None), item("other", 9, 6), item("extra", 5), item("old", 1)]
    frame = lambda rows: spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    compared = audit.compare_ledger(frame(due), frame(items), at(2))
    found = {r.Id: (r.finding, r.day.day, r.due and r.due.Quantity, r.item and r.item.Quantity) for r in compared.collect()}
    assert found == {"same": ("matching", 2, None, None), "same-null": ("matching", 2, None, None), "other": ("different", 3, 5, 6),
                     "gone": ("missing", 4, 1, None), "extra": ("unfounded", 5, None, 1)}
    counts = {r.day.day: tuple(r)[1:] for r in audit.count_findings(compared).collect()}
    assert counts == {2: (2, 2, 0, 0, 0), 3: (1, 0, 1, 0, 0), 4: (1, 0, 0, 1, 0), 5: (0, 0, 0, 0, 1)}
    assert audit.compare_ledger(frame([]), frame(items), None).where("finding = 'unfounded'").count() == len(items)
