"""Stored tables: partition replacement, round trips and the written job outputs."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from panelspark.plans import market
from panelspark.schemas import BAR_SCHEMA, FEATURES, LABEL, PRICE_SCHEMA
from panelspark.sources import files
from panelspark.sources.quotes import panel_from_bars
from tests.support import data_dir

T1, T2 = dt.datetime(2020, 1, 1, 8), dt.datetime(2020, 1, 2, 8)


def _bar(day, sym, adj, batch, fetched):
    return (dt.date(2020, 1, day), sym, adj, adj, adj, adj, adj, 10, batch, fetched)


def test_latest_batch_replaces_whole_history(spark):
    bars = spark.createDataFrame([
        _bar(1, "A", 1.0, "b1", T1), _bar(2, "A", 1.0, "b1", T1), _bar(3, "A", 1.0, "b1", T1),
        _bar(2, "A", 2.0, "b2", T2), _bar(2, "A", 2.0, "b2", T2), _bar(1, "B", 5.0, "b1", T1),
    ], BAR_SCHEMA)
    got = sorted((r["Symbol"], r["Date"].day, r["Adj_Close"]) for r in panel_from_bars(bars).collect())
    assert got == [("A", 2, 2.0), ("B", 1, 5.0)]


def test_price_table_replaces_only_written_symbols(spark, scratch):
    path = f"{scratch}/prices"
    first = spark.createDataFrame([(dt.date(2020, 1, 1), "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1),
                                   (dt.date(2020, 1, 1), "007", 2.0, 2.0, 2.0, 2.0, 2.0, 2),
                                   (dt.date(2020, 1, 1), "NA", 3.0, 3.0, 3.0, 3.0, 3.0, 3)], PRICE_SCHEMA)
    files.write_prices(first, path)
    update = spark.createDataFrame([(dt.date(2020, 1, 2), "A", 9.0, 9.0, 9.0, 9.0, 9.0, 9)], PRICE_SCHEMA)
    files.write_prices(update, path)
    files.write_prices(update, path)
    got = sorted((r["Symbol"], r["Date"].day, r["Volume"]) for r in files.read_prices(spark, path).collect())
    assert got == [("007", 1, 2), ("A", 2, 9), ("NA", 1, 3)]


def test_split_files_take_less_room_than_their_digits(spark, scratch):
    rows = [("train", 1 / (3 + i), dt.date(2020, 1, 1 + i % 9), f"S{i}", None if i % 7 == 0 else 1 / (7 + i)) for i in range(500)]
    files.write_splits(spark.createDataFrame(rows, "split string, Log_Return double, Date date, Symbol string, a double"), scratch, ["a"])
    files.write_manifest(spark, scratch, [LABEL, "a"])
    assert sorted(files.read_split(spark, scratch, "train").collect(), key=str) == sorted(((r[1], r[4]) for r in rows), key=lambda r: f"Row(Log_Return={r[0]!r}, a={r[1]!r})")
    written = sum(os.path.getsize(p) for p in glob.glob(f"{scratch}/rows/split=train/part-*"))
    assert 0 < written < 0.7 * sum(len(f"{r[1]!r},{'' if r[4] is None else repr(r[4])}\n") for r in rows)


def test_feature_job_writes_every_output(spark, scratch):
    folder = data_dir("sf0.001")
    market.store_prices(spark, folder, f"{scratch}/prices")
    returned = market.prepare_dataset(spark, f"{scratch}/prices", scratch)
    rows = returned.count()
    assert rows > 0
    manifest = files.read_manifest(spark, f"{scratch}/splits")
    assert manifest == [LABEL, *FEATURES]
    total = 0
    for split in ("train", "validation", "test"):
        part = files.read_split(spark, f"{scratch}/splits", split)
        assert part.columns == manifest
        total += part.count()
    assert total == rows
    stored_market = files.read_market_data(spark, f"{scratch}/market_data")
    idx = stored_market.agg(F.min("Index"), F.max("Index"), F.count("*"), F.countDistinct("Index")).first()
    assert idx[0] == 0 and idx[1] == idx[2] - 1 == idx[3] - 1
    stored = files.read_features(spark, f"{scratch}/features")
    assert stored.columns == market.build_features(spark, folder).columns


def test_feature_job_needs_both_split_dates(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        market.prepare_dataset(spark, f"{scratch}/prices", scratch, train_end=None)


def test_splits_are_disjoint_and_complete(spark):
    df = market.time_split(spark, data_dir("sf0.001"))
    assert df.count() == df.select("Date", "Symbol").distinct().count()
    assert set(r[0] for r in df.select("split").distinct().collect()) <= {"train", "validation", "test"}


def test_scaled_values_lie_in_unit_interval(spark):
    scaled = market.minmax_scale(spark, data_dir("sf0.001"))
    bounds = scaled.agg(*[F.min(c) for c in FEATURES], *[F.max(c) for c in FEATURES]).first()
    values = [v for v in bounds if v is not None]
    assert all(0.0 <= v <= 1.0 for v in values)


def test_imputation_keeps_present_values(spark):
    folder = data_dir("sf0.001")
    raw = market.build_features(spark, folder)
    filled = market.impute_group_mean(spark, folder)
    joined = raw.alias("r").join(filled.alias("f"), ["Date", "Symbol"])
    changed = joined.where(F.col("r.Currency_Volume").isNotNull() & (F.col("r.Currency_Volume") != F.col("f.Currency_Volume")))
    assert changed.count() == 0


def test_score_files_round_trip_in_line_order(spark, scratch):
    scores = spark.createDataFrame(
        [("m1", dt.date(2020, 1, 1), "B", 0.5), ("m1", dt.date(2020, 1, 1), "A", None),
         ("m1", dt.date(2020, 1, 2), "A", -1.25), ("m2", dt.date(2020, 1, 1), "A", 3.0)],
        "model_id string, Date date, Symbol string, Score double")
    files.write_score_files(scores, f"{scratch}/scores", by=("model_id",))
    back = files.read_predictions(spark, f"{scratch}/scores", by=("model_id",))
    got = sorted((r["model_id"], r["position"], r["Score"]) for r in back.collect())
    assert got == [("m1", 0, None), ("m1", 1, 0.5), ("m1", 2, -1.25), ("m2", 0, 3.0)]


def test_price_table_as_headed_csv(spark, scratch):
    rows = [(dt.date(2020, 1, 1), "007", 1.5, 2.0, 2.5, 1.0, 1.25, 10), (dt.date(2020, 1, 2), "NA", None, 3.0, 3.0, 3.0, 3.0, 0)]
    files.write_prices(spark.createDataFrame(rows, PRICE_SCHEMA), f"{scratch}/csv", fmt="csv")
    back = sorted(tuple(r) for r in files.read_prices(spark, f"{scratch}/csv", fmt="csv").collect())
    assert back == sorted(rows)


def test_stack_runs_tags_in_order(spark):
    from panelspark.operators.baseline import stack_runs

    t = spark.createDataFrame([(1.0,)], "x double")
    got = sorted((r["Simulation"], r["x"]) for r in stack_runs([t, t, t]).collect())
    assert got == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_stacking_drops_only_days_with_every_field_missing(spark):
    from panelspark.schemas import QUOTES_SCHEMA
    from panelspark.sources.quotes import stack_quotes

    t = dt.datetime(2020, 1, 5)
    rows = [("A", dt.date(2020, 1, 1), None, None, None, None, None, None, "b", t),
            ("A", dt.date(2020, 1, 2), None, None, None, 5.0, None, None, "b", t),
            ("A", dt.date(2020, 1, 3), 1.0, 1.0, 1.0, 1.0, 0.0, 0, "b", t),
            ("A", dt.date(2020, 1, 3), 1.0, 1.0, 1.0, 1.0, 0.0, 0, "b", t)]
    got = sorted((r["Date"].day, r["Close"], r["Adj_Close"]) for r in stack_quotes(spark.createDataFrame(rows, QUOTES_SCHEMA)).collect())
    assert got == [(2, 5.0, None), (3, 1.0, 0.0), (3, 1.0, 0.0)]


def test_a_years_backtest_equals_one_that_starts_with_it(spark):
    """The market rows of the plain backtest start with 2019, so both have the same curves."""
    from panelspark.plans import backtest

    data = data_dir("sf0.01")

    years = {(r.model_id, r.strategy): r for r in backtest.backtest_by_year(spark, data).where("year = 2019").collect()}
    metrics = {(r.model_id, r.Metrics): r for r in backtest.metrics_table(spark, data).collect()}
    assert years
    for (model, strategy), row in years.items():
        assert abs(row.compounded_return + 1 - metrics[model, "Final-Equity"][strategy]) < 1e-9
        sharpe = metrics[model, "Sharpe"][strategy]
        assert row.sharpe == sharpe or abs(row.sharpe - sharpe) < 1e-6


def test_manifest_stands_beside_the_files_it_describes(spark):
    data = data_dir("sf0.01")
    listed = [r.name for r in market.write_manifest(spark, data).orderBy("position").collect()]
    assert listed == [c for c in market.export_training_splits(spark, data).columns if c not in ("split", "Date", "Symbol")]


def test_features_are_moved_to_their_symbols_once(spark, scratch):
    """The windows deal the rows by symbol; writing them makes one file for each symbol without moving them again."""
    imputed = market.impute_group_mean(spark, data_dir("sf0.001"))
    files.write_features(imputed, f"{scratch}/features", dealt=True)
    stored = files.read_features(spark, f"{scratch}/features")
    assert len(stored.inputFiles()) == stored.select("Symbol").distinct().count() and stored.count() == imputed.count()
