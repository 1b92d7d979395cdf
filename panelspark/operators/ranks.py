"""Ranks in which equal values share the mean of their places, and the correlation of two rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_part(value: Column) -> Column:
    """A whole number that never falls as the value rises: eight steps for each doubling of its size,
    mirrored for negative values. It cuts a long run of values into parts."""
    size = F.floor(F.log2(F.abs(value)) * 8) + 10_000
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def with_shared_rank(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add `name`: twice the rank of `value` within its group, ascending from 2; equal values share the
    mean of their ranks, which doubled is a whole number. The value must not be null.

    Ranks follow from counts per distinct value: the counts before a part of the values, and those
    before the value within its part. So a group, such as a date, never has to fit into a task."""
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_part", value_part(F.col(value)))
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = counts.groupBy(*by, "_part").agg(F.sum("_n").alias("_n"))
    parts = parts.select(*by, "_part", before(Window.partitionBy(*by).orderBy("_part")).alias("_start"))
    ranked = counts.withColumn("_before", before(Window.partitionBy(*by, "_part").orderBy(value))).join(parts, [*by, "_part"])
    ranked = ranked.select(*by, value, (2 * (F.col("_start") + F.col("_before")) + F.col("_n") + 1).alias(name))
    return df.join(ranked, [*by, value]).select(*df.columns, name)


def rank_correlation(df: DataFrame, x: str, y: str, by: Sequence[str] = ("model_id", "Date")) -> DataFrame:
    """Per group, `pairs` (rows where both values are known) and `rank_correlation`: the Pearson
    correlation of the ranks by `x` and by `y`. Null with fewer than two pairs, or where all values of
    one side are equal. Sums are exact, so equal rankings give exactly 1."""
    known = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    ranked = with_shared_rank(with_shared_rank(known, by, x, "_x"), by, y, "_y")
    exact = lambda c: F.sum(c.cast("decimal(18,0)").cast("decimal(28,0)"))
    a, b = F.col("_x"), F.col("_y")
    sums = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("pairs"), exact(a).alias("a"), exact(b).alias("b"), F.sum((a * b).cast("decimal(28,0)")).alias("ab"),
                                   F.sum((a * a).cast("decimal(28,0)")).alias("aa"), F.sum((b * b).cast("decimal(28,0)")).alias("bb"))
    spread = lambda xy, x, y: (F.col(xy) - F.col(x) * F.col(y) / F.col("pairs")).cast("double")
    both = F.sqrt(spread("aa", "a", "a") * spread("bb", "b", "b"))
    value = F.when(both > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), spread("ab", "a", "b") / both)))
    return sums.select(*by, "pairs", value.alias("rank_correlation"))
