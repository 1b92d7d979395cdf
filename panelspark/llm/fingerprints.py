"""Fingerprints of texts that stay alike when the text is edited: minimum hashes of its shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelspark.llm.groups import sorted_groups, with_cells
from panelspark.session import materialize

#: Bytes of a shingle, and hash functions of which each leaves its minimum.
SHINGLE_BYTES, MINIMA = 12, 120
#: Members of one bucket that a task compares at once.
BUCKET_PART = 4_000

_BLOCK = 1 << 12
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def shingle_codes(text: str | None) -> np.ndarray:
    """A 32-bit hash for each run of twelve UTF-8 bytes. A shorter text is one shingle, filled up
    with zero bytes and told apart by its length; an empty one, too."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    short = max(SHINGLE_BYTES - len(raw), 0)
    padded = np.frombuffer(raw + bytes(short), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 8)
    eights = np.ascontiguousarray(windows).view(np.uint64).ravel()
    ahead = SHINGLE_BYTES - 8
    codes = (eights[:-ahead] * _MIX[0]) ^ (eights[ahead:] + np.uint64(short)) * _MIX[1]
    codes ^= codes >> np.uint64(29)
    return ((codes * _MIX[0]) >> np.uint64(32)).astype(np.uint32)


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(13)
    return (rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32))


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """The fingerprint of each text: two hex digits for each hash function, the low byte of the
    least value that it gives any shingle."""
    factors, shifts = (c.reshape(-1, 1) for c in _hash_family())
    values, out = np.empty(MINIMA * _BLOCK, np.uint32), []
    for text in texts:
        codes, low = shingle_codes(text), np.full(MINIMA, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(codes), _BLOCK):
            part = codes[start : start + _BLOCK]
            hashed = np.multiply(factors, part, out=values[: MINIMA * len(part)].reshape(MINIMA, -1))
            np.minimum(low, np.add(hashed, shifts, out=hashed).min(axis=1), out=low)
        out.append(low.astype(np.uint8).tobytes().hex())
    return out


def with_fingerprints(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `{column}_fingerprint` for each of the text columns, in place of the text itself.

    Equal texts have equal fingerprints; a null counts as an empty text. Texts that a batch
    holds more than once, in any of the columns, are hashed once. Other columns are kept."""
    others = [f for f in rows.schema.fields if f.name not in columns]
    schema = StructType([*others, *[StructField(f"{c}_fingerprint", StringType()) for c in columns]])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distinct = list(dict.fromkeys(t or "" for c in columns for t in batch[c]))
            found = dict(zip(distinct, fingerprints(distinct), strict=True))
            yield batch[[f.name for f in others]].assign(**{f"{c}_fingerprint": [found[t or ""] for t in batch[c]] for c in columns})

    return rows.mapInPandas(run, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints: the share
    of equal minima, less those that are equal by accident as bytes."""
    marks = [np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(-1, MINIMA) for s in (a, b)]
    equal = (marks[0] == marks[1]).mean(axis=1)
    return pd.Series(np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1))


def _first_alike(least_equal: int):
    """For each row of a cell, the smallest id before it whose fingerprint has so many equal minima."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, ["members", "cell"]):
            marks = np.frombuffer(bytes.fromhex("".join(group["fingerprint"])), np.uint8).reshape(-1, MINIMA)
            rest, first = np.arange(1, len(marks)), np.full(len(marks), -1)
            for k in range(len(marks) - 1):
                rest = rest[rest > k]
                if not len(rest):
                    break
                hit = (marks[rest] == marks[k]).sum(axis=1) >= least_equal
                first[rest[hit]], rest = k, rest[~hit]
            found = np.flatnonzero(first >= 0)
            yield pd.DataFrame({"fingerprint": group["fingerprint"].to_numpy()[found], "first": group["id"].to_numpy()[first[found]]})

    return run


def first_alike(prints: DataFrame, key: str, fingerprint: str, least: float = 0.8) -> DataFrame:
    """For each fingerprint in the table, the smallest `key` (`first_alike`) under an equal or a similar
    one, whose likeness is at least `least` (above 0): columns `fingerprint` and `first_alike`.

    Each distinct fingerprint stands once, however many rows share it. Similar ones differ in a limited
    number of minima. Cut into one band more than that, they agree in a whole band and share its bucket, so no
    similar pair is missed. All members of a bucket are compared; buckets with the same members are compared
    once, and large ones in parts of which each two meet in some task."""
    single = materialize(prints.groupBy(F.col(fingerprint).alias("fingerprint")).agg(F.min(key).alias("id")), "fingerprints")
    least_equal = next(n for n in range(1, MINIMA + 1) if (n / MINIMA - 1 / 256) / (1 - 1 / 256) >= least)
    edges = np.linspace(0, MINIMA, MINIMA - least_equal + 2).astype(int).tolist()
    bands = F.array(*[F.xxhash64(F.lit(a), F.substring("fingerprint", 2 * a + 1, 2 * (b - a))) for a, b in zip(edges[:-1], edges[1:])])
    single = single.withColumn("code", F.xxhash64("fingerprint"))
    bucket = Window.partitionBy("bucket")  # rows of two numbers
    sizes = single.where("id is not null").select("code", F.explode(bands).alias("bucket")).select(
        "code", F.count("*").over(bucket).alias("n"), F.bit_xor("code").over(bucket).alias("one"), F.bit_xor(F.xxhash64("code")).over(bucket).alias("two"))
    shared = sizes.where("n > 1").select("code", F.xxhash64("n", "one", "two").alias("members"), F.ceil(F.col("n") / BUCKET_PART).alias("parts")).distinct()
    cells = with_cells(shared.join(single, "code").drop("code"), "members", "parts", "fingerprint")
    found = cells.repartition("members", "cell").sortWithinPartitions("members", "cell", "id").mapInPandas(
        _first_alike(least_equal), StructType([StructField("fingerprint", StringType()), StructField("first", single.schema["id"].dataType)]))
    alike = found.groupBy("fingerprint").agg(F.min("first").alias("first"))
    return single.join(alike, "fingerprint", "left").select("fingerprint", F.coalesce("first", "id").alias("first_alike"))
