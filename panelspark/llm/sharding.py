"""Cutting a table into shards of near-equal bytes by ranges of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

#: Keys drawn for the splitters, and ranges between them, for each of which rows are sorted.
SAMPLED_KEYS, RANGES = 40_000, 2_000


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) and 16 for the rest of the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def range_number(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below `key`, by binary search."""
    if not splitters:
        return F.lit(0)
    found = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<long>")  # one literal, quick to plan
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])
    after = lambda at, step: F.when(F.get(found, at + step - 1) <= key, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), after)


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard) to a table with
    `id`, `key` (long) and `size`, so that shards are ranges of the key with near-equal bytes.

    Keys are drawn with a chance in proportion to their rows' size, and quantiles of the
    sample are the boundaries of ranges. A key that many rows share is such a boundary
    itself; where it makes a range much too full, its rows come first there, divided by a hash
    of the id. Sizes are summed per range, and running sums over the ranges and within
    each give every row its exact place among all bytes, hence its shard.

    Rows with one key stay together: where they lie across a boundary between shards, their middle byte
    decides. Only keys with more bytes than a shard are divided. So a shard's size is off by at most half of
    the rows of one key at each end. Equal rows are interchangeable."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    chance = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(chance * float(max(total, 1)) < F.col("size") * float(SAMPLED_KEYS))
    points = [k / RANGES for k in range(1, RANGES)]
    splitters = sorted(set(drawn.agg(F.percentile_approx("key", points, 100_000)).first()[0] or []))

    ranged = rows.withColumn("range", range_number(F.col("key"), splitters))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("range_size"), F.min("key").alias("least"))
    parts = F.ceil(F.col("range_size") * float(RANGES) / float(max(total, 1)) / 4)
    overfull = sizes.select("range", "least", parts.alias("parts")).where("parts > 1")
    first_key = F.col("key") == F.col("least")
    ranged = materialize(
        ranged.join(F.broadcast(overfull), "range", "left")  # at most one row for each range
        .withColumn("part", F.coalesce(F.when(first_key, F.pmod(F.xxhash64("id"), F.col("parts"))).otherwise(F.col("parts")), F.lit(0)))
        .drop("parts", "least"), "ranges")

    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range", "part").agg(F.sum("size").alias("s"), F.count("*").alias("n"))
    whole, none = before(Window.orderBy("range", "part")), F.lit(0).cast("long")
    starts = starts.select("range", "part", F.coalesce(F.sum("s").over(whole), none).alias("bytes_before"),
                           F.coalesce(F.sum("n").over(whole), none).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "size")
    placed = (
        ranged.join(starts, ["range", "part"])
        .withColumn("at", F.col("bytes_before") + F.coalesce(F.sum("size").over(before(inside)), none))
        .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("shard", F.floor((F.col("at") + F.col("size") / 2) * float(shards) / float(max(total, 1))).cast("int"))
        .withColumn("shard", F.least(F.lit(shards - 1), F.col("shard")))
    )
    placed = keep_together(materialize(placed, "places"), shards, total)
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")  # one row for each shard
            .withColumn("slot", F.col("row") - F.col("first_row"))
            .drop("range", "part", "at", "row", "bytes_before", "rows_before", "first_row"))


def keep_together(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Move the rows of each key that lies across a boundary between shards to the shard of their middle byte,
    unless they have more bytes than a shard. Only keys at the ends of shards can lie across one."""
    ends = placed.groupBy("shard").agg(F.min_by("key", "row").alias("first"), F.max_by("key", "row").alias("last"))
    across = ends.select(F.col("first").alias("key")).intersect(ends.select(F.col("last").alias("key")))
    groups = placed.join(F.broadcast(across), "key").groupBy("key").agg(F.min("at").alias("start"), F.sum("size").alias("bytes"))  # fewer than shards
    middle = F.floor((F.col("start") + F.col("bytes") / 2) * float(shards) / float(max(total, 1))).cast("int")
    whole = groups.where(F.col("bytes") * shards <= total).select("key", F.least(F.lit(shards - 1), middle).alias("_home"))
    moved = placed.join(F.broadcast(materialize(whole, "moved-keys")), "key", "left")
    return moved.withColumn("shard", F.coalesce("_home", "shard")).drop("_home")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of each document: doc_id, size, text_crc32, law (`bytes`), shard, slot and
    grown_shard (null: a further shard would move rows between the others).

    The key is a hash of the text, so equal texts share a shard unless they are more than a
    shard can hold. Only ids, sizes and hashes are shuffled. A null text counts as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"), record_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(materialize(rows, "keys"), shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the rows of `docs` as Parquet below `path`, one folder for each shard."""
    placed = shard_documents(docs, shards).select("doc_id", "shard").distinct()
    docs.join(placed, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)
