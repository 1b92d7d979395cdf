"""Near-duplicate documents by minimum hashes of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.groups import connected_components, sorted_groups, spanning_links, with_cells
from panelspark.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 7
#: Two signatures may differ this much more than the wanted similarity before the pair is
#: dropped unseen: 3.6 standard deviations of the share of equal minima among 168.
SIGNATURE_MARGIN = 0.10
#: Members of one bucket, and shingles of one cluster, that a task holds at once.
BUCKET_PART, CLUSTER_PART = 4_000, 3_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 15


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of `width` words. A shorter text is
    one shingle; a text without words has none."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(width, len(codes))
    n = len(codes) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = (out ^ codes[k : k + n]) * _PRIME
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    n = BANDS * BAND_ROWS
    return (rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, n, dtype=np.uint32))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, its smallest value under each universal hash function."""
    factors, shifts = _hash_family()
    out = np.full((len(sets), len(factors)), 0xFFFFFFFF, np.uint32)
    start = 0
    while start < len(sets):
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= _BLOCK):
            total += len(sets[end])
            end += 1
        values = (np.concatenate(sets[start:end]) >> np.uint64(32)).astype(np.uint32)
        offsets = np.cumsum([0, *(len(s) for s in sets[start : end - 1])])
        buffer = np.empty_like(values)
        for k, (a, b) in enumerate(zip(factors, shifts, strict=True)):
            np.multiply(values, a, out=buffer)
            np.add(buffer, b, out=buffer)
            out[start:end, k] = np.minimum.reduceat(buffer, offsets)
        start = end
    return out


def _sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.iloc[first : first + 1000]
            sets = [shingles(t) for t in part["text"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            minima = signatures([sets[i] for i in full])
            keys = np.zeros((len(full), BANDS), np.uint64)
            for r in range(BAND_ROWS):
                keys = (keys ^ minima[:, r::BAND_ROWS].astype(np.uint64)) * _PRIME
                keys ^= keys >> np.uint64(31)
            keys = (keys + np.arange(BANDS, dtype=np.uint64)) * _MIX
            out = pd.DataFrame({"doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets]})
            out[["set_sum", "set_xor", "bands", "signature"]] = None
            columns = {c: [None] * len(sets) for c in ("set_sum", "set_xor", "bands", "signature")}
            for i, band, low in zip(full, keys.view(np.int64), minima.astype(np.uint8), strict=True):
                mixed = (sets[i] ^ (sets[i] >> np.uint64(32))) * _MIX
                columns["set_sum"][i] = int(mixed.sum(dtype=np.uint64).astype(np.int64))
                columns["set_xor"][i] = int(np.bitwise_xor.reduce(sets[i]).astype(np.int64))
                columns["bands"][i] = band
                columns["signature"][i] = low.tobytes()
            for name, values in columns.items():
                out[name] = pd.Series(values, dtype="Int64" if name.startswith("set_") else object)
            yield out


def _bucket_links(least_equal: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in sorted_groups(batches, ["bucket", "cell"]):
            ids = group["doc_id"].to_numpy()
            marks = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(ids), -1)
            alike = lambda i, rest, marks=marks: (marks[rest] == marks[i]).sum(axis=1) >= least_equal
            found.extend((int(ids[i]), int(ids[j])) for i, j in spanning_links(len(ids), alike))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def confirmed_links(texts: list[str], percent: int) -> list[tuple[int, int]]:
    """Links that connect `texts` as all pairs do whose full shingle sets share at
    least `percent` of their union."""
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1] if sizes.sum() else np.empty(0, int)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(flat) + 1, bool)
    held: dict[str, np.ndarray] = {}

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        if "rest" not in held or len(held["rest"]) > 2 * len(rest):
            held["rest"] = rest
            held["flat"] = np.concatenate([flat[starts[j] : starts[j + 1]] for j in rest])
            held["starts"] = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        own = flat[starts[i] : starts[i + 1]]
        mark[own] = True
        shared = np.add.reduceat(mark[held["flat"]], held["starts"], dtype=np.int64)
        mark[own] = False
        shared = shared[np.searchsorted(held["rest"], rest)]
        return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

    full = np.flatnonzero(sizes)
    if len(full) < len(sets):
        return [(int(full[i]), int(full[j])) for i, j in confirmed_links([texts[k] for k in full], percent)]
    return spanning_links(len(sets), alike)


def _cluster_links(percent: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["cluster", "cell"]):
            ids = group["doc_id"].to_numpy()
            links = confirmed_links(list(group["text"]), percent)
            yield pd.DataFrame([(int(ids[i]), int(ids[j])) for i, j in links], columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles share `percent` of their union.

    Returns one row per row of `docs` (columns `doc_id` and `text` are read, others
    ignored): doc_id, n_shingles, component_id (the smallest doc_id reachable through
    links) and kept (true for the one document of each group that has that id).

    1. One pass hashes each text into minima, 24 band keys and a key of its whole set.
    2. Equal sets become one representative, so copies never meet in a bucket.
    3. Within each band bucket, signatures are compared and a spanning set of likely
       links is kept; their components are the clusters that can hold real links.
    4. Within each cluster, full shingle sets decide; a spanning set of confirmed links
       and the links of copies give the components.
    Large buckets and clusters are cut into parts of which each two meet in some task.

    Null or blank texts have no shingles and link with nothing. Rows that repeat a
    doc_id count as one document with several texts. A null doc_id has a null
    component_id and is kept."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(docs.mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, signature binary"),
        "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_sum", "set_xor"]
    first = usable.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = usable.select("doc_id", *same).join(first, same).select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b")).where("a <> b")
    single = materialize(usable.join(first, same).where("doc_id = first_id").drop("first_id", "set_sum", "set_xor"),
                         "distinct-texts")

    buckets = single.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BUCKET_PART).alias("parts"))
    members = with_cells(buckets.join(sizes, "bucket").join(single.select("doc_id", "signature"), "doc_id"),
                         "bucket", "parts", "doc_id")
    least_equal = int((percent / 100 - SIGNATURE_MARGIN) * BANDS * BAND_ROWS)
    likely = members.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell").mapInPandas(
        _bucket_links(least_equal), "a long, b long")

    clusters = materialize(connected_components(likely).join(
        single.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n")), "node"), "clusters")
    parts = clusters.groupBy("component").agg(F.ceil(F.sum("n") / CLUSTER_PART).alias("parts"))
    texts = docs.join(clusters.join(parts, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "parts"), "doc_id")
    confirmed = with_cells(texts, "cluster", "parts", "doc_id").repartition("cluster", "cell").sortWithinPartitions(
        "cluster", "cell").mapInPandas(_cluster_links(percent), "a long, b long")

    groups = connected_components(confirmed.unionByName(copies))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs`, all columns, of the one document kept in each group."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
