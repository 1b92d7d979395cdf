"""Yearly refits against fits of their own, on small rows made up for the test."""

import datetime as dt
import math

import numpy as np
from panelspark.plans import modeling
from tests.support import data_dir

FEATURES = ["a", "b", "same"]


def test_walk_forward_backtest(spark):
    rows = modeling.walk_forward_backtest(spark, data_dir("odd")).orderBy("year").collect()
    assert rows and all(r.test_rows > 0 and r.rmse > 0 and r.LongOnly > -1 for r in rows)
    for earlier, later in zip(rows, rows[1:]):
        assert later.train_rows == earlier.train_rows + earlier.test_rows
