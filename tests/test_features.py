"""Hand-worked feature cases: two horizons (2, 3) and one pair over a tiny panel."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelspark.operators import features as feat
from panelspark.operators import prepare as prep
from panelspark.schemas import PRICE_SCHEMA

D1, D2, D3, D4 = dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 6), dt.date(2020, 1, 7)

ROWS = [
    (D1, "A", 10.0, 10.0, None, None, None, 100), (D2, "A", 20.0, 20.0, None, None, None, 100),
    (D3, "A", 10.0, 10.0, None, None, None, 300), (D4, "A", 40.0, 40.0, None, None, None, 100),
    (D1, "B", 5.0, 10.0, None, None, None, 50), (D2, "B", 5.0, 10.0, None, None, None, 50),
    (D3, "B", None, 10.0, None, None, None, None), (D4, "B", 10.0, 20.0, None, None, None, 100),
    (D4, "C", 8.0, 8.0, None, None, None, 0),
]


@pytest.fixture()
def panel(spark):
    return spark.createDataFrame(ROWS, PRICE_SCHEMA)


@pytest.fixture()
def small_features(panel):
    return feat.build_features(panel, horizons=(2, 3), pairs=((2, 3),))


def _by_key(df):
    return {(r["Symbol"], r["Date"]): r for r in df.collect()}


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_feature_values(small_features):
    rows = _by_key(small_features)
    expected = {
        ("A", D1): (None, 1000, 1000, 1000, 0, 1.5), ("A", D2): (0.693147, 2000, 3000, 3000, 0, 1.5),
        ("A", D3): (-0.693147, 3000, 5000, 6000, -1000, 1.25), ("A", D4): (1.386294, 4000, 7000, 9000, -2000, 1.166667),
        ("B", D1): (None, 500, 500, 500, 0, 1.5), ("B", D2): (0.0, 500, 1000, 1000, 0, 1.5),
        ("B", D3): (None, None, 500, 1000, -500, 0.75), ("B", D4): (None, 2000, 2000, 2500, -500, 1.2),
        ("C", D4): (None, 0, 0, 0, 0, None),
    }
    for key, (lr, cv, s2, s3, ab, rel) in expected.items():
        r = rows[key]
        got = (r["Log_Return"], r["Currency_Volume"], r["Currency_Volume_2"], r["Currency_Volume_3"],
               r["Currency_Volume_Absolute_Chng_2_3"], r["Currency_Volume_Relative_Chng_2_3"])
        for g, e in zip(got, (lr, cv, s2, s3, ab, rel)):
            assert close(g, e), (key, got)


def test_symbol_index_ties_alphabetical(small_features):
    idx = {r["Symbol"]: r["Symbol_idx"] for r in small_features.select("Symbol", "Symbol_idx").distinct().collect()}
    assert idx == {"A": 0.0, "B": 1.0, "C": 2.0}


def test_column_order(panel):
    cols = feat.build_features(panel).columns
    assert cols[:5] == ["Log_Return", "Date", "Symbol", "Symbol_idx", "Currency_Volume"]
    assert len(cols) == 42
    assert cols[14:16] == ["Currency_Volume_Absolute_Chng_5_10", "Currency_Volume_Relative_Chng_5_10"]


def test_imputation(small_features):
    rows = _by_key(prep.impute_group_mean(small_features))
    assert close(rows[("A", D1)]["Log_Return"], 0.462098)
    assert close(rows[("B", D1)]["Log_Return"], 0.0)
    assert close(rows[("B", D3)]["Currency_Volume"], 1000.0)
    assert rows[("C", D4)]["Log_Return"] is None
    assert close(rows[("A", D2)]["Log_Return"], 0.693147)


def test_minmax_scaling(small_features, spark):
    scaled = _by_key(prep.minmax_scale(prep.impute_group_mean(small_features),
                                       columns=[c for c in small_features.columns[3:]]))
    assert close(scaled[("A", D4)]["Currency_Volume"], 1.0)
    assert close(scaled[("B", D4)]["Currency_Volume"], 0.5)
    assert close(scaled[("C", D4)]["Currency_Volume"], 0.0)
    assert scaled[("A", D1)]["Currency_Volume_Absolute_Chng_2_3"] is None
    assert close(scaled[("A", D4)]["Log_Return"], 1.386294)


def test_time_split_counts(small_features):
    split = prep.time_split(small_features, D2, D4)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 2, "validation": 4, "test": 3}


def test_time_split_requires_dates(small_features):
    with pytest.raises(ValueError):
        prep.time_split(small_features, None, D4)


def test_zero_price_gives_null_return(spark):
    rows = [(D1, "Z", 5.0, 5.0, None, None, None, 1), (D2, "Z", 0.0, 5.0, None, None, None, 1),
            (D3, "Z", 4.0, 5.0, None, None, None, 1)]
    out = _by_key(feat.log_returns(spark.createDataFrame(rows, PRICE_SCHEMA)))
    assert out[("Z", D2)]["Log_Return"] is None
    assert out[("Z", D3)]["Log_Return"] is None


def test_long_horizon_running_sums_match_sliding_frames(spark):
    """Running-sum differences equal a directly computed sliding sum at every horizon."""
    from pyspark.sql import Window

    rows = [(dt.date(2000, 1, 1) + dt.timedelta(days=i), "S", 1.0, 10.0 + (i % 7) * 0.37, None, None, None,
             None if i % 11 == 0 else 1000 + (i * 37) % 501) for i in range(900)]
    df = feat.currency_volume(spark.createDataFrame(rows, PRICE_SCHEMA))
    out = feat.rolling_sums(df)
    w = Window.partitionBy("Symbol").orderBy("Date")
    for h in (5, 252, 756):
        direct = F.sum("Currency_Volume").over(w.rowsBetween(-(h - 1), 0))
        cmp = out.withColumn("direct", direct).select(f"Currency_Volume_{h}", "direct").collect()
        for a, b in cmp:
            assert close(a, b, 1e-12)
