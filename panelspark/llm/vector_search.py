"""Nearest vectors by inner product through a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.groups import sorted_groups
from panelspark.llm.vector_duplicates import usable_vectors
from panelspark.session import materialize

#: Vectors on which the trees are fitted.
FITTED_VECTORS = 20_000
TREES, DEPTH = 4, 6
#: Leaves that a query visits, of TREES * 2 ** DEPTH. In vectors without any structure, the nearest
#: are hardly nearer than others, and a recall of 0.9 takes a third of the leaves. Clustered
#: vectors need far fewer, and deeper trees.
VISITS = 96
LEAF_PART = 20_000


class Forest:
    """Trees whose nodes split space at the median of a projection onto the difference of two
    random vectors. Node k has the children 2k + 1 and 2k + 2; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.planes = np.zeros((trees, 2**depth - 1, sample.shape[1]))
        self.middles = np.zeros((trees, 2**depth - 1))
        for t in range(trees):
            inside = {0: np.arange(len(sample))}
            for k in range(2**depth - 1):
                rows = inside.pop(k)
                if len(rows) > 1:
                    a, b = rng.choice(rows, 2, replace=False)
                    plane = sample[a] - sample[b]
                else:
                    plane = rng.normal(size=sample.shape[1])
                plane = plane / max(np.linalg.norm(plane), 1e-12)
                side = sample[rows] @ plane
                self.planes[t, k], self.middles[t, k] = plane, np.median(side) if len(rows) else 0.0
                right = side > self.middles[t, k]
                inside[2 * k + 1], inside[2 * k + 2] = rows[~right], rows[right]

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distances to every plane: vectors x trees x nodes."""
        return np.einsum("nd,tkd->ntk", vectors, self.planes, optimize=True) - self.middles

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        margins = self.margins(vectors)
        node = np.zeros(margins.shape[:2], int)
        for _ in range(self.depth):
            right = np.take_along_axis(margins, node[:, :, None], axis=2)[:, :, 0] > 0
            node = 2 * node + 1 + right
        return node - (2**self.depth - 1)

    def search(self, margins: np.ndarray, visits: int, sizes: list[list[int]], wanted: int) -> list[tuple[int, int]]:
        """The leaves (tree, leaf) to visit for one query, best first. All trees share a priority
        queue, in which a branch counts as far as the farthest plane crossed on the way to it. The search
        goes on beyond `visits` until the leaves of one tree, which share no row, hold `wanted` rows
        by their `sizes`, or no leaf is left."""
        inner, sides = 2**self.depth - 1, margins.tolist()
        queue, found, met = [(0.0, t, 0) for t in range(len(sides))], [], [0] * len(sides)
        while queue and (len(found) < visits or max(met) < wanted):
            far, t, node = heapq.heappop(queue)
            while node < inner:
                m = sides[t][node]
                near = 2 * node + 1 + (m > 0)
                heapq.heappush(queue, (max(far, abs(m)), t, 4 * node + 3 - near))
                node = near
            found.append((t, node - inner))
            met[t] += sizes[t][node - inner]
        return found


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that gives all vectors the same length: then the nearest vector of a
    query, which has 0 there, is the one with the largest inner product."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, visits: int = VISITS) -> DataFrame:
    """The `k` rows with the largest inner product found for each query, itself left out.

    Both tables have `vec_id` and `embedding` (all of one length). Returns query_id, rank (from
    1; ties to the smaller vec_id), vec_id and score, in double precision on the original vectors.

    The trees are fitted on at most 20,000 vectors; every row is then put into its leaf of
    each tree. A query visits leaves in the order of the shared queue, meets their rows in
    blocks, and keeps the best of each leaf; the best of all leaves are its result. Equal
    vectors are one entry with their k + 1 smallest ids, which is as many as a query can return.

    With fewer than k candidates, all of them are returned. Null, empty, zero or non-finite vectors
    take no part. Repeated rows with one vec_id count once. An empty table gives no rows."""
    usable = usable_vectors(rows)
    norms = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    few = F.slice(F.sort_array(F.collect_set("vec_id")), 1, k + 1)
    numbered = usable.withColumn("at", F.dense_rank().over(Window.partitionBy("embedding", F.pmod("vec_id", F.lit(64))).orderBy("vec_id")))
    entries = materialize(numbered.where(F.col("at") <= k + 1).groupBy("embedding").agg(few.alias("ids")), "vectors")
    longest = entries.agg(F.max(norms)).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if longest is None:
        return rows.sparkSession.createDataFrame([], schema)
    fitted = entries.orderBy(F.xxhash64("embedding")).limit(FITTED_VECTORS).toPandas()
    longest = float(np.sqrt(longest))
    forest = Forest(_lift(np.stack(fitted["embedding"].to_numpy()), longest))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first : first + 1000]
                leaf = forest.leaves(_lift(np.stack(part["embedding"].to_numpy()), longest))
                row, tree = np.indices(leaf.shape).reshape(2, -1)
                yield pd.DataFrame({"leaf": tree * 2**forest.depth + leaf.ravel(), "query_id": pd.array([None] * len(row), "Int64"),
                                    "ids": part["ids"].to_numpy()[row], "embedding": part["embedding"].to_numpy()[row]})

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                vectors = np.stack(part["embedding"].to_numpy())
                sides = forest.margins(np.column_stack([vectors, np.zeros(len(vectors))]))
                found = [forest.search(s, visits, sizes, k + 1) for s in sides]
                row = np.repeat(np.arange(len(part)), [len(f) for f in found])
                yield pd.DataFrame({"leaf": [t * 2**forest.depth + leaf for f in found for t, leaf in f],
                                    "query_id": pd.array(part["vec_id"].to_numpy()[row], "Int64"), "ids": None,
                                    "embedding": part["embedding"].to_numpy()[row]})

    kind = "leaf int, query_id long, ids array<long>, embedding array<double>"
    placed = materialize(entries.mapInPandas(place, kind), "leaves")
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_PART).alias("parts"))
    sizes = [[0] * 2**forest.depth for _ in range(TREES)]
    for leaf, size in placed.groupBy("leaf").agg(F.sum(F.size("ids"))).collect():  # one row for each leaf
        sizes[leaf >> forest.depth][leaf % 2**forest.depth] = size
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).mapInPandas(ask, kind)
    either = (
        placed.join(F.broadcast(parts), "leaf")  # one row for each leaf
        .withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts"))).drop("parts")
        .unionByName(asked.join(F.broadcast(parts), "leaf")
                     .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")))

    def rank(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["leaf", "part"]):
            asks = group["query_id"].notna().to_numpy()
            if asks.all() or not asks.any():
                continue
            vectors = np.stack(group["embedding"].to_numpy())
            ids, query = group["ids"].to_numpy()[~asks], group["query_id"].to_numpy()[asks].astype(np.int64)
            least = np.array([i[0] for i in ids])
            order = np.argsort(least)
            here, ids = vectors[~asks][order], ids[order]
            for first in range(0, len(query), 500):
                scores = vectors[asks][first : first + 500] @ here.T
                top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                out = [(q, int(i), scores[n, e]) for n, q in enumerate(query[first : first + 500])
                       for e in top[n] for i in ids[e] if i != q]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = either.repartition("leaf", "part").sortWithinPartitions("leaf", "part").mapInPandas(
        rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
