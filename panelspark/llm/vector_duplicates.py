"""Near-duplicate vectors by cosine, compared within the cells of a spherical k-means."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.groups import connected_components, sorted_groups
from panelspark.session import materialize

#: Vectors on which the cells are fitted, vectors wanted in a cell, and most cells.
FITTED_VECTORS, CELL_VECTORS, MOST_CELLS = 20_000, 4_096, 1_024
#: Home vectors or visitors of one cell that a task holds at once, and pairs that it compares at once.
CELL_PART, BLOCK_PAIRS = 20_000, 1_000_000


def usable_vectors(rows: DataFrame, key: str = "vec_id", kind: str = "array<double>") -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and has only finite components."""
    value = F.col("embedding").cast(kind)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(key).cast("long").alias(key), value.alias("embedding")).where(
        F.col(key).isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres that maximise the cosine of each unit vector with its centre."""
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), cells, replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def unit_vectors(column: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _visits(centres: np.ndarray, threshold: float):
    """Each vector in its home cell and in every earlier cell where a partner can lie. The plane between two
    cells goes through the origin, so a partner beyond it is at least as far in angle as the plane."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    border = np.sqrt(1 - threshold**2) if threshold > 0 else 1.0

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.iloc[first : first + 2000]
                near = unit_vectors(part["embedding"]) @ centres.T
                home = near.argmax(axis=1)
                gap = near[np.arange(len(part)), home][:, None] - near
                row, cell = np.nonzero((gap <= border * apart[home] + 1e-9) & (np.arange(len(centres)) <= home[:, None]))
                yield pd.DataFrame({"vec_id": part["vec_id"].to_numpy()[row], "weight": part["weight"].to_numpy()[row],
                                    "home": home[row] == cell, "cell": cell, "embedding": part["embedding"].to_numpy()[row]})

    return run


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest item number that each of n items reaches through the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(threshold: float):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["cell", "home_part", "part"]):
            unit, ids = unit_vectors(group["embedding"]), group["vec_id"].to_numpy()
            weight, asks = group["weight"].to_numpy(), group["asks"].to_numpy()
            mine, others = np.flatnonzero(asks), np.flatnonzero(~asks)
            if not len(mine) or not len(others):
                continue
            # A vector stands on both sides of its home cell: its two rows are one item.
            unique, item = np.unique(ids, return_inverse=True)
            count, label = np.zeros(len(ids), np.int64), np.arange(len(unique))
            guest = ~group["home"].to_numpy()[others]
            step = max(1, BLOCK_PAIRS // len(others))
            for first in range(0, len(mine), step):
                block = mine[first : first + step]
                i, j = np.nonzero(unit[block] @ unit[others].T >= threshold)
                apart = item[block[i]] != item[others[j]]
                i, j = i[apart], j[apart]
                if not len(i):
                    continue
                np.add.at(count, block[i], weight[others[j]])
                back = guest[j]  # home vectors ask for themselves
                np.add.at(count, others[j[back]], weight[block[i[back]]])
                one, two = label[item[block[i]]], label[item[others[j]]]
                if (one != two).any():
                    label = local_labels(len(unique), one, two)[label]
            found = np.flatnonzero(count)
            yield pd.DataFrame({"a": ids[found], "n": count[found], "b": unique[label[item[found]]]})

    return run


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors (`vec_id`, `embedding`) whose cosine in double precision is at least
    `threshold` and group them: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id), one row per row.

    Equal vectors are compared once and counted by number. Spherical k-means centres, fitted
    on at most 20,000 vectors, assign each vector to its home cell; it also visits every earlier cell
    that can hold a partner, so that no link is lost. The home vectors of a cell are compared with all
    vectors in it in blocks, and links count for both; large cells are cut into parts.

    Null, zero or non-finite vectors link with nothing. Rows that repeat a vec_id count as
    one vector if they are equal, and otherwise share the links of all. A row without a vec_id is kept."""
    kind = "array<float>" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    usable = usable_vectors(rows, kind=kind)
    distinct = materialize(usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.countDistinct("vec_id").alias("weight")), "vectors")
    count = distinct.count()
    own = rows.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not count:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    fitted = distinct.orderBy(F.xxhash64("vec_id")).limit(FITTED_VECTORS).toPandas()
    sample = unit_vectors(fitted["embedding"])
    centres = spherical_kmeans(sample, int(np.clip(count // CELL_VECTORS, 1, min(MOST_CELLS, len(sample)))))

    visits = materialize(distinct.mapInPandas(
        _visits(centres, threshold), f"vec_id long, weight long, home boolean, cell int, embedding {kind}"), "cells")
    parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / CELL_PART).alias("parts"),
                                       F.ceil(F.count_if("home") / CELL_PART).alias("home_parts"))
    visits = visits.join(F.broadcast(parts), "cell")  # one row for each cell
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["vec_id", "weight", "home", "cell", "home_part", "part", "asks", "embedding"]
    asking = visits.where("home").withColumn("home_part", one("home_parts")).withColumn("part", each("parts")).withColumn("asks", F.lit(True))
    asked = visits.where("home_parts > 0").withColumn("part", one("parts")).withColumn("home_part", each("home_parts")).withColumn("asks", F.lit(False))
    keys = ["cell", "home_part", "part"]
    found = materialize(asking.select(columns).unionByName(asked.select(columns)).repartition(*keys)
                        .sortWithinPartitions(*keys).mapInPandas(_compare(threshold), "a long, n long, b long"), "links")

    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    same = distinct.select("embedding", F.col("vec_id").alias("first_id"), "weight")
    members = materialize(usable.join(same, "embedding").join(counts, "first_id", "left").select(
        "vec_id", "first_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "members")
    groups = connected_components(found.select("a", "b").unionByName(
        members.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))))
    links = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links"))
    return (
        own.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
