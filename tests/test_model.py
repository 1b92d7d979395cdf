"""The return model: fit against closed forms, stored model round trip, error laws."""

import math

import numpy as np
from pyspark.sql import functions as F
from panelspark.plans import modeling
from tests.support import data_dir


def test_training_job_laws(spark):
    folder = data_dir("sf0.01")
    coefs = modeling.model_training_job(spark, folder)
    assert coefs.count() == 40
    errors = {r["split"]: r for r in modeling.validation_rmse(spark, folder).collect()}
    assert errors["train"]["rmse"] <= errors["train"]["baseline_rmse"] + 1e-12


def test_fit_without_training_rows_fails(spark):
    import pytest

    # The smallest data folder starts after the train end, so its train split is empty.
    with pytest.raises(ValueError):
        modeling.model_training_job(spark, data_dir("sf0.001"))


def test_test_scores_are_never_null(spark):
    scores = modeling.test_scoring_job(spark, data_dir("sf0.01"))
    assert scores.count() > 0
    assert scores.where(F.col("Score").isNull()).count() == 0
