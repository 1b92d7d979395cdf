"""Hourly activity and price range per stock, kept up to date from price checks that arrive late, repeated and out of order.

A message that arrives more than `LATEST_HOURS` after its event is too late: it is counted as such and changes nothing
else. Ids of the others are remembered only while a repeat could still be in time, so the state is as large as the
last days of the stream and not as its whole length. Each micro-batch writes what it adds to the hours under its own
number. A batch that runs again after a stop replaces its own share, and reading adds up all shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import signals as sg
from panelspark.schemas import TICKS_SCHEMA

LATEST_HOURS = 24
SHARE = ("symbol string, window_start timestamp, ticks long, low double, high double, "
         "last struct<event_ts: timestamp, tick_id: string, price: double>, late_rows long")


def counted_messages(ticks: DataFrame) -> DataFrame:
    """Every message with its price (null if it isn't valid or the message is too late) and `late`, and a further row
    with `counted` for the first of each id that is in time. `ticks` may be a stream.

    Repeats can't change a lowest, highest or last price, so only the count needs the ids seen before."""
    too_late = F.col("received_at") > F.col("event_ts") + F.expr(f"INTERVAL {LATEST_HOURS} HOURS")
    parsed = sg.parse_ticks(ticks)
    price = F.when(F.col("price_ok") & ~too_late, F.col("price"))
    every = parsed.select("tick_id", "symbol", "event_ts", price.alias("price"), too_late.alias("late"), F.lit(False).alias("counted"))
    key = ["tick_id", "symbol", "event_ts"]  # a repeat has the same symbol and time
    first = ticks.withWatermark("received_at", f"{LATEST_HOURS} hours").where(~too_late).select(*key, "received_at").dropDuplicatesWithinWatermark(key)
    return every.unionByName(first.select(*key, F.lit(None).cast("double").alias("price"), F.lit(False).alias("late"), F.lit(True).alias("counted")))


def hourly_share(messages: DataFrame) -> DataFrame:
    """What counted messages add to each symbol and UTC hour of event_ts."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)
    last = F.when(F.col("price").isNotNull(), F.struct("event_ts", "tick_id", "price"))
    return messages.groupBy("symbol", hour.alias("window_start")).agg(
        F.count_if("counted").alias("ticks"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.max(last).alias("last"), F.count_if("late").alias("late_rows"))


def stream_activity(spark: SparkSession, ticks_path: str, activity_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from landed messages (a folder or a glob) into the shares below `activity_path`. Files
    are read in the order in which they landed."""
    spark.createDataFrame([], SHARE).write.mode("ignore").parquet(f"{activity_path}/batch=-1")
    reader = spark.readStream.schema(TICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def record(batch: DataFrame, number: int) -> None:
        hourly_share(batch).write.mode("overwrite").parquet(f"{activity_path}/batch={number}")

    writer = counted_messages(reader.parquet(ticks_path)).writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_activity(spark: SparkSession, activity_path: str) -> DataFrame:
    """One row per symbol and hour with any message: ticks, low, high, last_price (at the latest event, ties by
    greatest tick_id) and late_rows."""
    shares = spark.read.schema(SHARE).parquet(activity_path)
    whole = shares.groupBy("symbol", "window_start").agg(
        F.sum("ticks").alias("ticks"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.max("last").alias("last"), F.sum("late_rows").alias("late_rows"))
    return whole.select("symbol", "window_start", "ticks", "low", "high", F.col("last.price").alias("last_price"), "late_rows")
