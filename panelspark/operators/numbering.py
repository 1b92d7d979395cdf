"""Row positions under a total order without gathering a group into one task.

A window over a group that grows with the data (all symbols of a date, all rows of
a table) would send the whole group to a single task. Here the caller names a
leading part of the order, such as the date of rows ordered by date and symbol.
Rows are numbered within their part, and each part starts where the parts before
it end. That is repeatable, so the input need not be stored first, and
it works alike for few and many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import join_small


def row_positions(df: DataFrame, order: Sequence, part: Column | str, partition_by: Sequence[str] = (),
                  name: str = "position", descending: bool = False) -> DataFrame:
    """Add `name`: the zero-based position of each row within its `partition_by`
    group when sorted by `order` (column names or sort expressions). `order`
    should be a total order within a group so positions are reproducible.

    `part` must never decrease along `order` (never increase, with `descending`):
    its first key, or something coarser where that key has too many values.
    Only the rows of one part have to fit into a task; the table of parts,
    with a count for each, is joined back after a size check."""
    tagged = df.withColumn("_part", F.col(part) if isinstance(part, str) else part)
    counts = tagged.groupBy(*partition_by, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    key = F.desc("_part") if descending else F.asc("_part")
    earlier = Window.partitionBy(*partition_by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_group_{i}") for i, c in enumerate(partition_by)], F.col("_part").alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_part").eqNullSafe(F.col("_of"))
    for i, c in enumerate(partition_by):
        same = same & F.col(c).eqNullSafe(F.col(f"_group_{i}"))
    inside = Window.partitionBy(*partition_by, "_part").orderBy(*order)
    position = (F.col("_start") + F.row_number().over(inside) - 1).cast("long")
    return join_small(tagged, starts, same).withColumn(name, position).select(*df.columns, name)
