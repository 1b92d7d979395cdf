"""Buy/sell decisions from price checks, and the transaction ledger.

A price check becomes a transaction when its price and quantity are valid: buy
at 50 or below, sell above. Messages are deduplicated by tick_id first (a
redelivery repeats symbol, event time and body), so late or repeated deliveries
change nothing. The ledger is keyed by Id; an upsert replaces an existing item
with the same Id, so repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.ticks import (
    is_object, parse_body, price_decimal, price_is_valid, price_value, quantity_value, signal,
)
from panelspark.schemas import TRANSACTION_SCHEMA


def parse_ticks(ticks: DataFrame) -> DataFrame:
    """Per delivery: price (double), price_4 (decimal), quantity, price_ok and
    `reason` (null when the message can become a transaction)."""
    parsed = ticks.withColumn("_parsed", parse_body("body"))
    p = F.col("_parsed")
    obj = is_object(F.col("body"), p)
    reason = (
        F.when(~obj, "unparsable")
        .when(~price_is_valid(p), "bad_price")
        .when(quantity_value(p).isNull(), "bad_qty")
    )
    return parsed.select(
        "tick_id", "symbol", "event_ts", "received_at",
        F.when(obj, price_value(p)).alias("price"),
        F.when(obj, price_decimal(p)).alias("price_4"),
        F.when(obj, quantity_value(p)).alias("quantity"),
        F.when(obj, price_is_valid(p)).otherwise(False).alias("price_ok"),
        reason.alias("reason"),
    )


PARSED_FIELDS = ("symbol", "event_ts", "price", "price_4", "quantity", "price_ok", "reason")


def distinct_parsed(parsed: DataFrame) -> DataFrame:
    """One row per tick_id, with its earliest arrival. A redelivery repeats
    symbol, event time and body, so every delivery parses alike; messages are
    parsed before this step so that their text (which may carry long notes)
    never crosses the shuffle. Grouping is by message id, so a symbol carrying
    a large share of the messages does not skew it, and the aggregate combines
    map-side."""
    first = parsed.groupBy("tick_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*PARSED_FIELDS), "received_at").alias("_m"),
    )
    return first.select("tick_id", "received_at", *[F.col(f"_m.{c}").alias(c) for c in PARSED_FIELDS])


def checked_ticks(ticks: DataFrame) -> DataFrame:
    """Landed price checks, parsed and de-duplicated by tick_id."""
    return distinct_parsed(parse_ticks(ticks))


def threshold_signal(ticks: DataFrame) -> DataFrame:
    """Every distinct tick with a valid price: tick_id, stock_price, signal."""
    valid = checked_ticks(ticks).where(F.col("price_ok"))
    return valid.select("tick_id", F.col("price").alias("stock_price"), signal(F.col("price")).alias("signal"))


def transactions_from(parsed: DataFrame) -> DataFrame:
    """Typed transactions of parsed ticks that have a valid price and quantity."""
    valid = parsed.where(F.col("reason").isNull())
    return valid.select(
        F.col("tick_id").alias("Id"),
        signal(F.col("price")).alias("Type"),
        F.col("price_4").cast("decimal(18,4)").alias("Price"),
        F.col("quantity").cast("bigint").alias("Quantity"),
        F.col("event_ts").alias("Timestamp"),
        F.col("symbol").alias("Symbol"),
    )


def quarantine_from(parsed: DataFrame) -> DataFrame:
    """Ticks that cannot become transactions, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("tick_id", "received_at", "reason")


def to_transactions(ticks: DataFrame) -> DataFrame:
    return transactions_from(checked_ticks(ticks))


def quarantine_bad_ticks(ticks: DataFrame) -> DataFrame:
    return quarantine_from(checked_ticks(ticks))


def ledger_items(ledger: DataFrame) -> DataFrame:
    """Ledger export rows typed as transactions (numbers and times sent as text)."""
    return ledger.select(
        F.col("id").alias("Id"),
        F.col("type").alias("Type"),
        F.col("price").try_cast("decimal(18,4)").alias("Price"),
        F.col("quantity").try_cast("bigint").alias("Quantity"),
        F.col("timestamp").try_cast("timestamp").alias("Timestamp"),
        F.col("symbol").alias("Symbol"),
    )


def latest_per_id(items: DataFrame, order: str) -> DataFrame:
    """Keep the row with the greatest `order` per Id."""
    cols = TRANSACTION_SCHEMA.fieldNames()
    best = items.groupBy("Id").agg(F.max_by(F.struct(*cols[1:]), F.col(order)).alias("_v"))
    return best.select("Id", *[F.col(f"_v.{c}").alias(c) for c in cols[1:]])


def upsert_transactions(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """Put every new transaction under its Id; a new row replaces the old one. One join, so
    that the messages behind `new` are read once."""
    cols = TRANSACTION_SCHEMA.fieldNames()
    old = ledger.select(F.lit(True).alias("_old"), *[F.col(c).alias(f"_{c}") for c in cols])
    both = new.select(F.lit(True).alias("_new"), *cols).join(old, F.col("Id") == F.col("_Id"), "full_outer")
    return both.select(*[F.when(F.col("_new"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in cols])


def daily_profit(transactions: DataFrame) -> DataFrame:
    """Position, cash and profit per Symbol and UTC day with at least one transaction.

    Every symbol starts without position and cash, and there are no costs. The position is
    valued at the day's latest price (ties: greatest Id). Transactions are summed by day
    before the running totals, so a symbol's group is as long as the calendar."""
    bought = F.when(F.col("Type") == "buy", F.col("Quantity")).otherwise(0)
    sold = F.when(F.col("Type") == "sell", F.col("Quantity")).otherwise(0)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("Timestamp") / 86400).cast("int"))
    daily = transactions.where("Symbol is not null").groupBy("Symbol", day.alias("day")).agg(
        F.coalesce(F.sum(bought), F.lit(0)).alias("bought"), F.coalesce(F.sum(sold), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.col("Price") * (sold - bought).cast("decimal(19,0)")), F.lit(0)).cast("decimal(38,4)").alias("_flow"),
        F.max_by("Price", F.struct("Timestamp", "Id")).alias("last_price"))
    so_far = Window.partitionBy("Symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = daily.withColumn("position", F.sum(F.col("bought") - F.col("sold")).over(so_far)).withColumn(
        "cash", F.sum("_flow").over(so_far).cast("decimal(38,4)"))
    value = (F.col("last_price") * F.col("position").cast("decimal(19,0)")).cast("decimal(38,4)")
    return held.select("Symbol", "day", "bought", "sold", "position", "cash", "last_price",
                       (F.col("cash") + value).cast("decimal(38,4)").alias("profit"))
