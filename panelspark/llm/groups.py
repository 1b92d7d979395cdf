"""Helpers for work on groups of rows inside a task, and for graphs of linked ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def with_cells(rows: DataFrame, group: str, parts: str, member: str) -> DataFrame:
    """Spread each group over cells, so that no task has to hold a large group.

    `parts` says into how many parts a group is cut (1 for most groups). Each row
    belongs to one part, by a hash of `member`, and is sent to every pair of parts
    that holds its own: any two rows of a group meet in at least one `cell`."""
    part = F.pmod(F.xxhash64(F.col(member)), F.col(parts).cast("long"))
    return (
        rows.withColumn("_part", part)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts).cast("long") - 1)))
        .withColumn("cell", F.least("_part", "_other") * F.col(parts) + F.greatest("_part", "_other"))
        .drop("_part", "_other", parts)
    )


def sorted_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition whose rows are sorted by `keys`, one frame each,
    also where a group spans several batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = [batch[k].to_numpy() for k in keys]
        changes = np.zeros(len(batch) - 1, bool)
        for v in values:
            changes |= v[1:] != v[:-1]
        edges = [0, *(np.flatnonzero(changes) + 1), len(batch)]
        if held and any(held[-1][k].iloc[-1] != v[0] for k, v in zip(keys, values, strict=True)):
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start and held:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect items 0 to n-1 exactly as all links would, fewer than n of them.

    `linked(i, rest)` tells which of the items `rest` are linked with `i`. Each item
    is only compared with those that no earlier item has reached."""
    rest, links = np.arange(n), []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = linked(i, rest)
            found = rest[hit].tolist()
            links.extend((i, j) for j in found)
            queue.extend(found)
            rest = rest[~hit]
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id in `links` (columns `a` and `b`) with the smallest id that it
    reaches: columns `node` and `component`. Ids without a link do not appear.

    Alternates large-star steps (each node hands its larger neighbours to its
    smallest one) and small-star steps (its smaller neighbours) until nothing
    changes. Each step is a grouped minimum and a join, and each round is stored, so
    neither the driver nor a single task ever holds a component."""
    state = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    before = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before:
            break
        before = mark
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .where("u > v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        state = materialize(
            small.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
            .unionByName(lowest.select("u", F.col("low").alias("v"))).distinct(), "links")
    stars = state.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return stars.unionByName(state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
