"""Comparing the ledger with the transactions that price checks should have put there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.sketches import event_day
from panelspark.schemas import TRANSACTION_SCHEMA

FINDINGS = ("matching", "different", "missing", "unfounded")


def compare_ledger(due: DataFrame, items: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Match due transactions with ledger items by Id: Id, day, finding, and both versions (due and item) of all that
    doesn't match. A due transaction's item is `matching` or `different`, or the item is `missing`. An item without
    a due transaction is `unfounded`, or left out if it is older than `since`, the first message. `day` is the UTC day
    of the due transaction, else of the item. Both sides have one row per Id."""
    fields = TRANSACTION_SCHEMA.fieldNames()
    side = lambda df, name: df.select(F.col("Id").alias(f"_{name}"), F.struct(*fields).alias(name))
    both = side(due, "due").join(side(items, "item"), F.col("_due") == F.col("_item"), "full_outer")
    same = F.lit(True)
    for field in fields[1:]:
        same = same & F.col(f"due.{field}").eqNullSafe(F.col(f"item.{field}"))
    finding = F.when(F.col("_due").isNull(), "unfounded").when(F.col("_item").isNull(), "missing").when(same, "matching").otherwise("different")
    known = both.withColumn("finding", finding).withColumn("_at", F.coalesce("due.Timestamp", "item.Timestamp"))
    older = (F.col("finding") == "unfounded") & F.coalesce(F.col("_at") < F.lit(since).cast("timestamp"), F.lit(False))
    version = lambda name: F.when(F.col("finding") != "matching", F.col(name)).alias(name)
    return known.where(~older).select(F.coalesce("_due", "_item").alias("Id"), event_day("_at").alias("day"), "finding", version("due"), version("item"))


def count_findings(compared: DataFrame) -> DataFrame:
    """Per day, the due transactions and the number of each finding."""
    count = lambda *names: F.count_if(F.col("finding").isin(*names))
    return compared.groupBy("day").agg(count(*FINDINGS[:3]).alias("due"), *[count(f).alias(f) for f in FINDINGS])
