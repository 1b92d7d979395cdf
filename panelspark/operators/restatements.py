"""What each download of a stock's prices changed against the download before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schemas import PRICE_FIELDS
from panelspark.session import join_small

KEY = ("Symbol", "batch_id")


def compare_batches(bars: DataFrame) -> DataFrame:
    """Each date of each two successive batches of a symbol: `change` (added, removed, restated or null), `factor`
    (later over earlier Adj_Close, four decimals, for restated dates) and the later batch's values.

    `bars` are named bars with batch_id and fetched_at, without days on which every field is missing. A row
    stands for its own batch and for the one after; both sides of a date meet in one aggregate."""
    batches = bars.groupBy(*KEY).agg(F.max("fetched_at").alias("fetched_at"))
    order = Window.partitionBy("Symbol").orderBy("fetched_at", "batch_id")  # the few downloads of a symbol
    batches = batches.select(*KEY, F.lag("batch_id").over(order).isNotNull().alias("_compared"), F.lead("batch_id").over(order).alias("_next"))
    sides = F.array_compact(F.array(
        F.when(F.col("_compared"), F.struct(F.col("batch_id").alias("batch_id"), F.lit(True).alias("later"))),
        F.when(F.col("_next").isNotNull(), F.struct(F.col("_next").alias("batch_id"), F.lit(False).alias("later")))))
    rows = join_small(bars, batches, list(KEY)).select("Symbol", "Date", F.struct(*PRICE_FIELDS).alias("_bar"), F.explode(sides).alias("_side"))
    found = rows.groupBy("Symbol", "_side.batch_id", "Date").agg(
        F.max(F.when(F.col("_side.later"), F.col("_bar"))).alias("_new"), F.max(F.when(~F.col("_side.later"), F.col("_bar"))).alias("_old"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_new").eqNullSafe(F.col("_old")), "restated"))
    factor = F.round(F.try_divide(F.col("_new.Adj_Close"), F.col("_old.Adj_Close")), 4)
    return found.withColumn("change", change).select(
        *KEY, "Date", "change", F.when(F.col("change") == "restated", factor).alias("factor"), *[F.col(f"_new.{c}").alias(c) for c in PRICE_FIELDS])


def changed_ranges(compared: DataFrame) -> DataFrame:
    """Longest runs of successive dates of both batches with equal change and factor; none for unchanged dates."""
    order = Window.partitionBy(*KEY).orderBy("Date")
    same = F.struct("change", "factor").eqNullSafe(F.lag(F.struct("change", "factor")).over(order))
    marked = compared.withColumn("_starts", F.when(same, 0).otherwise(1))
    runs = marked.withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where("change is not null").groupBy(*KEY, "_run", "change", "factor").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("dates")).select(
        *KEY, "change", "first_date", "last_date", "dates", "factor")
