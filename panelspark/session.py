"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a side broadcast by `join_small`.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# Estimated in-memory width of a value, by type name, for the broadcast size check.
_WIDTH = {"double": 8, "bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "date": 4, "timestamp": 8,
          "timestamp_ntz": 8, "boolean": 1, "float": 4}


# For each open `temporary_results` block, the work folders named within it.
_blocks: list[list[str]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir).

    On a cluster this must be a shared file system; it is never invented there.
    Only a local-mode session without the setting gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="panelspark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one job run, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/panelspark-{name}-{uuid.uuid4().hex[:12]}"
    if _blocks:
        _blocks[-1].append(path)
    return path


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove all work folders that jobs make within the block when it ends, also after an error.

    Jobs return DataFrames that read tables in these folders, so write or collect what you need before the block
    ends. Folders made before or after it stay. Blocks can be nested; jobs in other threads count as well."""
    made: list[str] = []
    _blocks.append(made)
    try:
        yield
    finally:
        _blocks.pop()
        jvm, settings = spark._jvm, spark._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(settings).delete(path, True)


def materialize(df: DataFrame, name: str = "stage", rows_per_file: int = 0) -> DataFrame:
    """Compute `df` once into a Parquet table under the shared checkpoint folder
    and return a DataFrame reading it. This cuts the lineage (a lost executor
    re-reads the table instead of recomputing the plan) at the cost of one pass;
    an eager reliable checkpoint would evaluate the plan twice. With `rows_per_file`, for
    rows of many megabytes, no file has more rows, so that readers and writers hold few at once."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: fixed widths for numbers and dates, 32 bytes for
    strings and other variable-width values, plus a row header."""
    return 16 + sum(_WIDTH.get(f.dataType.simpleString(), 32) for f in df.schema.fields)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_BYTE_LIMIT, salt_by: str | None = None, salts: int = 64) -> DataFrame:
    """Join `big` with an aggregated `small` side. The small side is stored once,
    counted, and broadcast only when rows x estimated row width is within
    `limit` bytes; otherwise a shuffle join is used. With `salt_by` (for a
    key that many big rows share, such as a date) the shuffle join spreads each
    key over `salts` tasks: big rows get a salt from a hash of `salt_by`, and
    the small side (one row per key) is repeated once per salt."""
    small = materialize(small, "small-side")
    fits = small.count() * row_width(small) <= limit
    if not fits and salt_by is not None and how in ("inner", "left") and isinstance(on, (str, list, tuple)):
        keys = [on] if isinstance(on, str) else list(on)
        salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)))
        salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
    side = F.broadcast(small) if fits else small
    joined = big.join(side, on, how)
    if how in ("left_semi", "leftsemi", "semi", "left_anti", "leftanti", "anti"):
        return joined.select(*big.columns)
    return joined
