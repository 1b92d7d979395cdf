"""Sales matched with the oldest open purchases of the same stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import join_small

#: Units of a stock that share a bucket, as a multiple of its mean trade.
BUCKET_TRADES = 4


def with_units_before(trades: DataFrame, by: Sequence[str], order: Sequence[str], part: str, quantity: str = "Quantity") -> DataFrame:
    """Add `_first`: the units of all earlier trades of the group. Units are added up within a part of the
    order (such as a day), and each part starts where the parts before it end, so that a stock
    with a large share of all trades doesn't have to fit into a task."""
    before = lambda window, c: F.coalesce(F.sum(c).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = trades.groupBy(*by, part).agg(F.sum(quantity).alias("_units"))
    parts = parts.select(*by, part, before(Window.partitionBy(*by).orderBy(part), "_units").alias("_start"))
    inside = before(Window.partitionBy(*by, part).orderBy(*order), quantity)
    return trades.withColumn("_inside", inside).join(parts, [*by, part]).withColumn("_first", F.col("_start") + F.col("_inside")).drop("_inside", "_start")


def match_lots(transactions: DataFrame) -> DataFrame:
    """Match the nth unit bought of each Symbol with the nth unit sold, in order of Timestamp, then Id.

    So a sale closes the oldest open purchases, and what it sells beyond them is closed by later purchases.
    One row per buy and sell with matched units: quantity, profit and closed_at (when the later of the
    two took place). Transactions without a Symbol or a positive Quantity are left out.

    A trade is an interval of units. Intervals that overlap meet in buckets of a few mean trades of their
    stock, so each is compared with its neighbours alone; a pair counts in the bucket where it begins."""
    trades = transactions.where("Symbol is not null and Quantity > 0 and Type in ('buy', 'sell')").withColumn(
        "_day", F.coalesce(F.floor(F.unix_micros("Timestamp") / 86_400_000_000), F.lit(-(1 << 40))))
    widths = trades.groupBy("Symbol").agg(F.ceil(F.avg("Quantity") * BUCKET_TRADES).cast("long").alias("_width"))
    placed = join_small(with_units_before(trades, ["Symbol", "Type"], ["Timestamp", "Id"], "_day"), widths, "Symbol")
    last = F.col("_first") + F.col("Quantity") - 1
    placed = placed.withColumn("_last", last).withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("_first") / F.col("_width")), F.floor(F.col("_last") / F.col("_width")))))

    side = lambda kind: placed.where(F.col("Type") == kind).select("Symbol", "_bucket", "_width", *[
        F.col(c).alias(f"{kind}_{c.strip('_').lower()}") for c in ("Id", "Price", "Timestamp", "_first", "_last")])
    begins, ends = F.greatest("buy_first", "sell_first"), F.least("buy_last", "sell_last")
    pairs = side("buy").join(side("sell").drop("_width"), ["Symbol", "_bucket"]).where((begins <= ends) & (F.floor(begins / F.col("_width")) == F.col("_bucket")))
    quantity = ends - begins + 1
    profit = ((F.col("sell_price") - F.col("buy_price")) * quantity.cast("decimal(18,0)")).cast("decimal(38,4)")
    return pairs.select("Symbol", "buy_id", "sell_id", quantity.alias("quantity"), profit.alias("profit"),
                        F.greatest("buy_timestamp", "sell_timestamp").alias("closed_at"))
