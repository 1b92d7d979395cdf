"""Linear models refitted each year on all earlier rows, from one pass over the panel.

A least-squares fit needs only sums and products of its columns. These are computed once per year;
the sums of all earlier years, added up, give the next year's model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.model import RIDGE
from panelspark.schemas import FEATURES, LABEL

MODEL = "year int, train_rows long, mean double, intercept double, weights array<double>"


def yearly_products(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Per year, the matrix of summed products of (1, label, features) over rows with a label: columns year
    and products (its values, row by row). A missing feature counts as 0. Tasks add up their own rows, so
    little more than one matrix per year and task is shuffled."""
    width = len(features) + 2
    columns = [F.lit(1.0).alias("one"), F.col(label).alias("label"), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{k}") for k, c in enumerate(features)]]
    known = rows.where(F.col(label).isNotNull()).select(F.year("Date").alias("year"), *columns)

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, own in batch.groupby("year"):
                values = own.drop(columns="year").to_numpy(float)
                sums[int(year)] = sums.get(int(year), 0.0) + values.T @ values
        if sums:
            yield pd.DataFrame({"year": list(sums), "products": [s.ravel() for s in sums.values()]})

    found = known.mapInPandas(add_up, "year int, products array<double>")
    summed = found.select("year", F.posexplode("products").alias("at", "value")).groupBy("year", "at").agg(F.sum("value").alias("value"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))  # one entry for each pair of columns
    return summed.groupBy("year").agg(F.transform(ordered, lambda e: e["value"]).alias("products")).where(F.size("products") == width * width)


def solve(products: np.ndarray, ridge: float = RIDGE) -> tuple[float, np.ndarray]:
    """Intercept and weights of the ridge regression that `train_model` fits: the penalty applies to
    standardised columns. Constant features get a weight of 0."""
    n = products[0, 0]
    mean = products[0] / n
    spread = products / n - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread), 0))
    live = np.flatnonzero(deviation[2:] > 1e-12 * np.maximum(1, np.abs(mean[2:]))) + 2
    weights = np.zeros(len(mean) - 2)
    if deviation[1] > 0 and len(live):
        scale = deviation[live]
        left = spread[np.ix_(live, live)] / np.outer(scale, scale) + ridge / deviation[1] * np.eye(len(live))
        weights[live - 2] = np.linalg.solve(left, spread[live, 1] / scale) / scale
    return float(mean[1] - weights @ mean[2:]), weights


def expanding_models(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """One model for each year of `rows` that has labelled rows before it: year, train_rows, mean (of the
    earlier labels), intercept and weights. Only one matrix for each year reaches the driver."""
    years = sorted(r[0] for r in rows.select(F.year("Date")).distinct().collect() if r[0] is not None)
    per_year = {r["year"]: np.reshape(r["products"], (len(features) + 2, -1)) for r in yearly_products(rows, features, label).collect()}
    total, found = np.zeros((len(features) + 2,) * 2), []
    for year in years:
        if total[0, 0]:
            intercept, weights = solve(total)
            found.append((year, round(total[0, 0]), float(total[0, 1] / total[0, 0]), intercept, weights.tolist()))
        total = total + per_year.get(year, 0.0)
    return rows.sparkSession.createDataFrame(found, MODEL)


def score_by_year(rows: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Score each row with its year's model; years without one are left out. Adds year, mean and Score."""
    value = F.col("intercept")
    for k, c in enumerate(features):
        value = value + F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * F.col("weights")[k]
    scored = rows.withColumn("year", F.year("Date")).join(F.broadcast(models), "year")  # one row for each year
    return scored.withColumn("Score", value)
