"""Randomised checks of the legs and curves against a direct pandas computation."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators import portfolio as pf

SYMBOLS = [f"S{i}" for i in range(9)]


def _brute_force(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    out = []
    for (model, date), g in rows.groupby(["model_id", "Date"]):
        g = g.assign(_null=g["Score"].isna()).sort_values(["_null", "Score", "Symbol"], ascending=[True, False, True])
        longs, shorts = g.head(n)["Log_Return"], g.tail(n)["Log_Return"]
        out.append((model, date, longs.mean(), shorts.mean()))
    legs = pd.DataFrame(out, columns=["model_id", "Date", "Longs", "Shorts"]).sort_values(["model_id", "Date"])
    legs["LongShort"] = legs["Longs"] - legs["Shorts"]
    for src, dst in (("Longs", "LongOnly"), ("Shorts", "LongTheShort"), ("LongShort", "LongShort_curve")):
        run = legs.groupby("model_id")[src].transform(lambda s: s.fillna(0).cumsum())
        legs[dst] = np.where(legs[src].isna(), np.nan, np.exp(run))
    return legs


row = st.tuples(
    st.sampled_from(["m1", "m2"]), st.integers(0, 4), st.sampled_from(SYMBOLS),
    st.one_of(st.none(), st.floats(-0.05, 0.05)),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, -1.0]), st.floats(-2, 2)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.integers(1, 4))
def test_legs_and_curves_match_direct_computation(spark, rows, n):
    frame = pd.DataFrame(rows, columns=["model_id", "day", "Symbol", "Log_Return", "Score"])
    frame = frame.drop_duplicates(["model_id", "day", "Symbol"])
    frame["Date"] = frame["day"].map(lambda d: dt.date(2020, 1, 1) + dt.timedelta(days=d))
    frame = frame.drop(columns="day")
    df = spark.createDataFrame(
        [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
         for r in frame[["model_id", "Date", "Symbol", "Log_Return", "Score"]].itertuples(index=False)],
        "model_id string, Date date, Symbol string, Log_Return double, Score double")
    got = pf.equity_curves(pf.leg_returns(df, n)).toPandas().sort_values(["model_id", "Date"]).reset_index(drop=True)
    legs = pf.leg_returns(df, n).toPandas().sort_values(["model_id", "Date"]).reset_index(drop=True)
    want = _brute_force(frame, n).reset_index(drop=True)
    assert len(got) == len(want)
    for a, b in ((legs["Longs"], want["Longs"]), (legs["Shorts"], want["Shorts"]),
                 (got["LongOnly"], want["LongOnly"]), (got["LongTheShort"], want["LongTheShort"]),
                 (got["LongShort"], want["LongShort_curve"])):
        assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-12, equal_nan=True)
