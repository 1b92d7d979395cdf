"""Per-universe features against a run on that universe alone, and models fitted by request. Requests
are made up for the test."""

import datetime as dt
import math
import os

import pytest

from panelspark.operators import features, selection

REQUESTS = "request_id string, model_id string, universe string, algorithm string, train_end date, validation_end date"
JAN = lambda year: dt.date(year, 1, 1)


def errors_of(spark, *candidates):
    """Three rows for each candidate: universe, algorithm, and its errors on train, validation and test."""
    rows = [(universe, algorithm, f"{universe}/{algorithm}", split, error, 0.5)
            for universe, algorithm, *errors in candidates for split, error in zip(("train", "validation", "test"), errors, strict=True)]
    return spark.createDataFrame(rows, "universe string, algorithm string, model_id string, split string, rmse double, baseline_rmse double")


def test_the_least_validation_error_is_chosen(spark):
    errors = errors_of(spark, ("u", "b", 0.1, 0.3, 0.9), ("u", "a", 0.2, 0.3, 0.8), ("u", "c", 0.0, 0.4, 0.0),
                       ("v", "a", 0.1, 0.2, None), ("untrained", "a", None, None, None))
    found = {(r.universe, r.algorithm): (r.chosen, r.test_rmse) for r in selection.choose_models(errors).collect()}
    assert found == {("u", "a"): (True, 0.8), ("u", "b"): (False, None), ("u", "c"): (False, None), ("v", "a"): (True, None)}
    with pytest.raises(Exception, match="failed fit: u/a"):
        selection.choose_models(errors_of(spark, ("u", "a", 0.1, math.nan, 0.1), ("u", "b", 0.1, 0.2, 0.1))).collect()
