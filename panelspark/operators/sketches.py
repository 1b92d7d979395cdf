"""Distinct counts over any period from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2 ** 14 registers: a standard error of 0.8 %, in at most 16 KB per day and column.
SKETCH_BITS = 14
COLUMNS = ("symbols", "messages")


def daily_sketches(ticks: DataFrame) -> DataFrame:
    """Per UTC day of event_ts, mergeable sketches of the distinct symbols and tick_ids. Adding a day's
    messages again changes nothing, and days can be combined in any order."""
    sketch = lambda c: F.hll_sketch_agg(c, SKETCH_BITS)
    return ticks.groupBy(event_day().alias("day")).agg(sketch("symbol").alias("symbols"), sketch("tick_id").alias("messages"))


def event_day(ts: str = "event_ts"):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def period_counts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For each stored day, the estimated distinct symbols and messages of the `days` calendar days that end with it,
    from the stored sketches alone."""
    ends = sketches.select(F.col("day").alias("_end"))
    reach = sketches.withColumn("_end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    merged = reach.join(ends, "_end", "left_semi").groupBy(F.col("_end").alias("day")).agg(*[F.hll_union_agg(c).alias(c) for c in COLUMNS])
    return merged.select("day", *[F.hll_sketch_estimate(c).cast("double").alias(c) for c in COLUMNS])


def exact_period_count(ticks: DataFrame, column: str, days: int = 30) -> DataFrame:
    """The same count exactly, from the messages: columns day and exact, for each day with messages and some others.

    A value is in every period that ends up to `days` - 1 days after one of its days. Where these spans
    begin and end is added up per day, so no row is repeated for each period."""
    seen = ticks.where(F.col(column).isNotNull()).select(column, event_day().alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy(column).orderBy("day"))  # a value's distinct days
    spans = seen.withColumn("begins", F.greatest("day", F.date_add(before, days)))
    step = lambda day, n: F.struct(day.alias("day"), F.lit(n).alias("step"))
    steps = spans.select(F.explode(F.array(step(F.col("begins"), 1), step(F.date_add("day", days), -1), step(F.col("day"), 0))).alias("s"))
    changes = steps.groupBy("s.day").agg(F.sum("s.step").alias("step"))
    so_far = F.sum("step").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))  # one row for each day
    return changes.select("day", so_far.alias("exact"))
