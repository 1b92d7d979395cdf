"""Mixing document sources to target shares of all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
#: Parts of each source's hash range; only the part in which its budget ends is sorted.
KEY_BITS = 12

#: ASCII white space, which separates words.
SPACE = r"[\x20\x09-\x0D]"

ADDED = ("size", "source_size", "target", "copies", "taken")


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Add `target` to a table of one row per source (`source`, `source_size`).

    Sources in code-point order, null last, weigh `weights`, repeating, and share all
    words. No target exceeds `most` times its source; what is cut off goes to the
    others by weight. With sources ordered by the share at which they are full, those
    before some point are full and the rest share what is left."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    full_at = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, rest = full_at.rowsBetween(Window.unboundedPreceding, -1), full_at.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("share", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        .withColumn("share", F.max(F.when(F.col("share") < F.col("level"), F.col("share"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("share") * F.col("weight"), F.col("most"))))
        .drop("weight", "most", "level", "share")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS, whole: bool = False) -> DataFrame:
    """How much the mix takes of each document: `docs` with `size` (words), `source_size`,
    `target` (words wanted from its source), `copies` (whole copies taken) and `taken`
    (words taken). Columns of those names in `docs` are replaced.

    Every document gets a hash-random key. A source whose target is above its size is
    taken whole as often as it fits; of the rest, documents are taken in key order until the
    budget ends. The document in which it ends gives just the missing words, so a source is
    less than a word off its target; with `whole`, it is taken if at least half of it fits,
    and left out otherwise. Words are summed per source and part of the key range, the
    running sums over parts find the part in which the budget ends, and only that part is
    sorted. Each row then compares its key with the one at which its source ends, so texts
    are never shuffled and a large source is never in one task.

    The mix is the same on each run. Null texts have no words. Null sources are one source.
    Equal rows share a key and are taken alike; an empty table gives an empty one."""
    columns = [c for c in docs.columns if c not in ADDED]
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    keyed = docs.select(*columns).withColumn("size", n_words(F.col("text"))).withColumn("_key", key)
    small = materialize(keyed.select("source", "size", "_key", F.shiftright("_key", 64 - KEY_BITS).alias("part")), "sizes")

    parts = small.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.floor(F.col("target") / F.col("source_size") + 1e-9)))
    sources = (sources.withColumn("epochs", F.coalesce(epochs, F.lit(1)).cast("int"))
               .withColumn("budget", F.greatest(F.lit(0), F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))))
    sources = materialize(sources, "targets")

    own = sources.withColumnRenamed("source", "_source")
    by_source = Window.partitionBy("source").orderBy("part")
    ends = materialize(
        parts.withColumn("until", F.sum("part_size").over(by_source))
        .join(own.select("_source", "budget"), F.col("source").eqNullSafe(F.col("_source")))
        .where("until - part_size <= budget and budget < until and budget > 0")
        .select("_source", F.col("part").alias("_part"), (F.col("budget") - F.col("until") + F.col("part_size")).alias("room")),
        "ends")
    last = (
        small.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .groupBy("source", "_key", "room").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .withColumn("room", F.col("room") - F.sum("words").over(Window.partitionBy("source").orderBy("_key")) + F.col("words"))
        .where("0 <= room and room < words")
        .select(F.col("source").alias("_last"), F.col("_key").alias("last_key"), F.floor(F.col("room") / F.col("rows")).alias("last_words")))
    plan = materialize(own.join(last, F.col("_source").eqNullSafe(F.col("_last")), "left").select(
        "_source", "source_size", "target", "epochs", "last_key", "last_words"), "mix")

    at_end = F.when(2 * F.col("last_words") >= F.col("size"), F.col("size")).otherwise(0) if whole else F.col("last_words")
    more = F.when(F.col("_key") < F.col("last_key"), F.col("size")).when(F.col("_key") == F.col("last_key"), at_end).otherwise(0)
    copies = F.col("epochs") + F.coalesce((F.col("_key") <= F.col("last_key")) & (F.col("_more") == F.col("size")), F.lit(False)).cast("int")
    return (
        keyed.join(plan, keyed["source"].eqNullSafe(plan["_source"]))
        .withColumn("_more", more).withColumn("copies", copies)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("_more"))
        .select(*columns, "size", "source_size", "target", "copies", "taken")
    )


def first_words(text: Column, number: Column) -> Column:
    """The text up to its word of that number, with the white space between words as it is."""
    inside = F.regexp_replace(text, rf"^{SPACE}+", "")
    starts = F.split(inside, rf"(?<={SPACE})(?!{SPACE})")
    return F.regexp_replace(F.array_join(F.slice(starts, F.lit(1), number.cast("int")), ""), rf"{SPACE}+$", "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS, whole: bool = False) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken. The document in which a
    source's budget ends comes once more with its first words only, unless `whole` is set."""
    own = {c: f"_own_{c}" for c in ADDED if c in docs.columns}
    mixed = mix_sources(docs.withColumnsRenamed(own), weights, most, whole)
    rest = F.col("taken") - F.col("copies") * F.col("size")
    words = F.array_repeat(F.col("size"), F.col("copies"))
    mixed = mixed.withColumn("_words", F.explode(F.when(rest > 0, F.array_append(words, rest)).otherwise(words)))
    text = F.when(F.col("_words") < F.col("size"), first_words(F.col("text"), F.col("_words"))).otherwise(F.col("text"))
    return mixed.withColumn("text", text).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
