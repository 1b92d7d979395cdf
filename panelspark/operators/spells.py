"""How long stocks stay in a leg, and how much of a leg is replaced each market date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schemas import LABEL
from panelspark.session import join_small

LEG = ("model_id", "leg")


def held_dates(legs: DataFrame, dates: DataFrame, by: Sequence[str] = LEG) -> DataFrame:
    """Add the number of each row's market date (`_number`) and the number of the market date on which the
    leg held the symbol before (`_before`, null if never). `dates` has one column, Date, without repeats."""
    numbered = dates.select("Date", F.row_number().over(Window.orderBy("Date")).alias("_number"))  # one row for each market date
    held = Window.partitionBy(*by, "Symbol").orderBy("_number")
    return join_small(legs, numbered, "Date").withColumn("_before", F.lag("_number").over(held))


def holding_spells(held: DataFrame, by: Sequence[str] = LEG) -> DataFrame:
    """One row for each longest run of successive market dates on which a leg holds a symbol, with the sum of
    its log returns (nulls skipped). `held` comes from `held_dates`."""
    so_far = Window.partitionBy(*by, "Symbol").orderBy("_number").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when(F.col("_before") == F.col("_number") - 1, 0).otherwise(1)
    return held.withColumn("_spell", F.sum(starts).over(so_far)).groupBy(*by, "Symbol", "_spell").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("dates"), F.sum(LABEL).alias("log_return")).drop("_spell")


def turnover(held: DataFrame, by: Sequence[str] = LEG) -> DataFrame:
    """Per leg and market date, the share of its stocks that it did not hold on the market date before."""
    new = F.when(F.col("_before") == F.col("_number") - 1, 0.0).otherwise(1.0)
    return held.groupBy(*by, "Date").agg(F.avg(new).alias("turnover"))
