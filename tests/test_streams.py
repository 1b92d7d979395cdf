"""Streams equal their batch form, also after a stop and a restart."""

import datetime as dt

import pytest

from panelspark.operators import signals as sg
from panelspark.streaming import ledger as lg
from tests.support import data_dir

T0 = dt.datetime(2019, 7, 1, 14, 0, 0)


def test_ledger_stream_survives_restart_and_replay(spark, scratch):
    ticks = spark.read.parquet(f"{data_dir('sf0.001')}/trade_ticks.parquet")
    ledger = sg.ledger_items(spark.read.parquet(f"{data_dir('sf0.001')}/ledger.parquet"))
    # Land the ticks as several files so the stream sees several micro-batches.
    ticks.repartition(6).write.parquet(f"{scratch}/landed")
    lg.start_ledger(ledger, f"{scratch}/ledger")
    paths = (f"{scratch}/landed", f"{scratch}/ledger", f"{scratch}/quarantine", f"{scratch}/ckpt")
    q = lg.stream_transactions(spark, *paths, max_files_per_trigger=2)
    q.awaitTermination()
    # A restart with the same checkpoint finds nothing new and changes nothing.
    q = lg.stream_transactions(spark, *paths, max_files_per_trigger=2)
    q.awaitTermination()
    streamed = lg.read_ledger(spark, f"{scratch}/ledger")
    batch = sg.upsert_transactions(ledger, sg.to_transactions(ticks))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    # Delivering everything again, and replaying that micro-batch, leaves the ledger as it was.
    landed = spark.read.parquet(f"{scratch}/landed")
    for _ in range(2):
        lg.record_batch(landed, 99, f"{scratch}/ledger", f"{scratch}/quarantine")
        assert sorted(lg.read_ledger(spark, f"{scratch}/ledger").collect()) == sorted(batch.collect())
    quarantined = lg.read_quarantine(spark, f"{scratch}/quarantine")
    assert sorted(quarantined.collect()) == sorted(sg.quarantine_bad_ticks(ticks).collect())
    compacted = lg.compact_ledger(spark, f"{scratch}/ledger", f"{scratch}/compacted")
    assert sorted(compacted.collect()) == sorted(batch.collect())


def test_ledger_stream_resumes_after_partial_run(spark, scratch):
    ticks = spark.read.parquet(f"{data_dir('sf0.001')}/trade_ticks.parquet")
    ledger = sg.ledger_items(spark.read.parquet(f"{data_dir('sf0.001')}/ledger.parquet"))
    ticks.repartition(4).write.parquet(f"{scratch}/landed")
    lg.start_ledger(ledger, f"{scratch}/ledger")
    paths = (f"{scratch}/landed", f"{scratch}/ledger", f"{scratch}/quarantine", f"{scratch}/ckpt")
    q = lg.stream_transactions(spark, *paths, max_files_per_trigger=1, available_now=False)
    while q.lastProgress is None or q.lastProgress.get("batchId", -1) < 0:
        q.awaitTermination(0.5)
    q.stop()
    q = lg.stream_transactions(spark, *paths, max_files_per_trigger=1)
    q.awaitTermination()
    batch = sg.upsert_transactions(ledger, sg.to_transactions(ticks))
    assert sorted(lg.read_ledger(spark, f"{scratch}/ledger").collect()) == sorted(batch.collect())


def _land_batches_in_order(spark, folder, target):
    """Write each download batch of `folder`'s quotes as its own file, oldest first."""
    from pyspark.sql import functions as F

    quotes = spark.read.parquet(f"{folder}/quotes.parquet")
    batches = [r["batch_id"] for r in quotes.groupBy("batch_id").agg(F.min("fetched_at").alias("t"))
               .orderBy("t", "batch_id").collect()]
    for i, b in enumerate(batches):
        quotes.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{target}/part={i:04d}")
    return quotes, len(batches)


def test_feature_refresh_equals_batch_job_after_restart(spark, scratch):
    import time

    from panelspark.operators import features as feat
    from panelspark.sources.quotes import price_panel
    from panelspark.streaming import refresh as rf

    quotes, n = _land_batches_in_order(spark, data_dir("sf0.001"), f"{scratch}/landed")
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    q = rf.stream_refresh(spark, f"{scratch}/landed/*", state, ckpt, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 300
    while (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    q = rf.stream_refresh(spark, f"{scratch}/landed/*", state, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    expected = feat.build_features(price_panel(quotes))
    got = rf.read_refreshed_features(spark, state)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Seeing the last batch again changes nothing.
    last = spark.read.parquet(f"{scratch}/landed/part={n - 1:04d}")
    rf.refresh_batch(last, n - 1, state)
    again = rf.read_refreshed_features(spark, state)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_refresh_drops_symbol_whose_latest_batch_is_empty(spark, scratch):
    from panelspark.operators import features as feat
    from panelspark.schemas import QUOTES_SCHEMA
    from panelspark.sources.quotes import price_panel
    from panelspark.streaming import refresh as rf

    def bar(sym, day, price, batch, hour):
        fields = (price,) * 5 + (100,) if price is not None else (None,) * 6
        return (sym, dt.date(2020, 1, day), *fields, batch, dt.datetime(2020, 2, 1, hour))

    first = [bar("A", d, 10.0 + d, "a1", 1) for d in range(1, 6)] + [bar("B", d, 20.0 + d, "b1", 1) for d in range(1, 4)]
    second = [bar("B", d, None, "b2", 2) for d in range(1, 4)]
    state = f"{scratch}/state"
    rf.start_state(spark, state)
    rf.refresh_batch(spark.createDataFrame(first, QUOTES_SCHEMA), 0, state)
    rf.refresh_batch(spark.createDataFrame(second, QUOTES_SCHEMA), 1, state)
    got = rf.read_refreshed_features(spark, state)
    expected = feat.build_features(price_panel(spark.createDataFrame(first + second, QUOTES_SCHEMA)))
    assert sorted(r["Symbol"] for r in got.select("Symbol").distinct().collect()) == ["A"]
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_refresh_may_stop_at_any_write(spark, scratch, monkeypatch):
    """Made-up bars: the second download restates A and adds C, which moves the index of B."""
    from panelspark.operators import features as feat
    from panelspark.schemas import QUOTES_SCHEMA
    from panelspark.sources.quotes import price_panel
    from panelspark.streaming import refresh as rf

    def bars(sym, days, price, batch, hour):
        return [(sym, dt.date(2020, 1, d), *(price + d,) * 5, 100, batch, dt.datetime(2020, 2, 1, hour)) for d in range(1, days + 1)]

    first = spark.createDataFrame(bars("A", 5, 10.0, "a1", 1) + bars("B", 4, 20.0, "b1", 1), QUOTES_SCHEMA)
    second = spark.createDataFrame(bars("A", 6, 11.0, "a2", 2) + bars("C", 5, 30.0, "c1", 2), QUOTES_SCHEMA)
    before, after = (sorted(feat.build_features(price_panel(q)).collect(), key=str) for q in (first, first.union(second)))
    state, write = f"{scratch}/state", rf._write_version
    rf.start_state(spark, state)
    rf.refresh_batch(first, 0, state)
    for stop_at in ("bars", "index", "features"):
        def stopping(df, folder, table, version):
            write(df.limit(1) if table == stop_at else df, folder, table, version)
            if table == stop_at:
                raise InterruptedError(table)

        monkeypatch.setattr(rf, "_write_version", stopping)
        with pytest.raises(InterruptedError):
            rf.refresh_batch(second, 1, state)
        assert sorted(rf.read_refreshed_features(spark, state).collect(), key=str) == before
    monkeypatch.setattr(rf, "_write_version", write)
    for _ in range(2):
        rf.refresh_batch(second, 1, state)
        assert sorted(rf.read_refreshed_features(spark, state).collect(), key=str) == after
