"""Writers and readers of the job's stored tables.

Tables partitioned by Symbol are written with dynamic partition overwrite, so a
write replaces exactly the symbols it contains and leaves the others alone, and
writing the same rows again leaves the same table. Readers always pass a fixed
schema: partition discovery would otherwise turn tickers such as 007 into
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.numbering import row_positions
from panelspark.schemas import (
    FEATURE_SCHEMA, FEATURE_TABLE, FEATURES, LABEL, MARKET_SCHEMA, PRICE_SCHEMA, STRATEGIES,
)


def write_by_symbol(df: DataFrame, path: str, fmt: str = "parquet", dealt: bool = False) -> None:
    """Write `df` partitioned by Symbol, replacing exactly the symbols it holds. Rows that are `dealt` by
    Symbol already, as after a window over each symbol, aren't moved again."""
    writer = ((df if dealt else df.repartition("Symbol")).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("Symbol"))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def _read_by_symbol(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_prices(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the price rows of every symbol in `df`; other symbols stay.
    `fmt` is parquet or csv (headed files, one folder per symbol)."""
    write_by_symbol(df.select(*PRICE_SCHEMA.fieldNames()), path, fmt)


def read_prices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a price table with its fixed schema. Headed CSV files are bound by
    position and a header that does not match the schema is an error."""
    if fmt == "csv":
        data = T.StructType([f for f in PRICE_SCHEMA.fields if f.name != "Symbol"] + [PRICE_SCHEMA["Symbol"]])
        reader = spark.read.schema(data).option("header", True).option("enforceSchema", False)
        return reader.csv(path).select(*PRICE_SCHEMA.fieldNames())
    return _read_by_symbol(spark, path, PRICE_SCHEMA)


def write_features(df: DataFrame, path: str, dealt: bool = False) -> None:
    """Save the imputed, unscaled feature table, one folder per symbol."""
    write_by_symbol(df.select(*FEATURE_TABLE), path, dealt=dealt)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return _read_by_symbol(spark, path, FEATURE_SCHEMA)


def write_market_data(df: DataFrame, path: str) -> None:
    """Save the backtest's market rows (Index, Log_Return, Date, Symbol)."""
    df.select(*MARKET_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def read_market_data(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MARKET_SCHEMA).parquet(path)


def manifest_frame(spark: SparkSession, columns=None) -> DataFrame:
    """position, name of each column of the headerless split files."""
    names = [LABEL, *FEATURES] if columns is None else list(columns)
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def write_manifest(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Record the column order of the headerless split files under `path/manifest`."""
    manifest = manifest_frame(spark, columns)
    manifest.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/manifest")
    return manifest


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    rows = (spark.read.schema("position int, name string").option("header", True)
            .csv(f"{path}/manifest").orderBy("position").collect())
    return [r["name"] for r in rows]


def write_splits(df: DataFrame, path: str, features=FEATURES, by: tuple = ()) -> None:
    """Overwrite train, validation and test as headerless, label-first CSV in ascending Date order, one
    folder per split (and per value of `by`); nulls are empty fields. All splits are sorted and written
    in one pass, in ranges of (Date, Symbol) that can divide a date. The files are gzipped: written out, the
    digits of a number take more than twice its size."""
    order = (*by, "split", "Date", "Symbol")
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.select(*by, "split", LABEL, *features).write.mode("overwrite").option("header", False)
    writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").partitionBy(*by, "split").csv(f"{path}/rows")


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split back through the manifest written beside it; the other splits' files aren't read."""
    names = read_manifest(spark, path)
    schema = T.StructType([*[T.StructField(n, T.DoubleType()) for n in names], T.StructField("split", T.StringType())])
    return spark.read.schema(schema).option("header", False).csv(f"{path}/rows").where(F.col("split") == split).drop("split")


def write_results(metrics: DataFrame, equity: DataFrame, path: str, prefix: str = "real", by: tuple = (), dealt: bool = False) -> None:
    """Write the metrics and equity tables of a backtest under `prefix`; with `by`, one folder per value, its curves
    gzipped in the order of their dates. Curves that are `dealt` by these columns already aren't moved again."""
    for table, name in ((metrics, "metrics"), (equity, "equity")):
        if by and not (dealt and name == "equity"):
            table = table.repartition(*by)
        if by and name == "equity":
            table = table.sortWithinPartitions(*by, "Date")
        writer = table.write.mode("overwrite").option("header", True).option("zlib.compress.level", "BEST_SPEED")
        writer = writer.option("compression", "gzip" if by and name == "equity" else "none")
        (writer.partitionBy(*by) if by else writer).csv(f"{path}/{prefix}_{name}")


def read_metrics(spark: SparkSession, path: str, prefix: str = "real", keys=()) -> DataFrame:
    """Read back a metrics table written by `write_results` (key columns are strings)."""
    cols = ", ".join([f"{k} string" for k in keys] + ["Metrics string"] + [f"{s} double" for s in STRATEGIES])
    return spark.read.schema(cols).option("header", True).csv(f"{path}/{prefix}_metrics")


def write_score_files(scores: DataFrame, path: str, order=("Date", "Symbol"), by: tuple = ()) -> None:
    """Write one headerless score per line, in `order`, as text files; with `by`,
    one sub-folder per value of those columns (for example one per model)."""
    ordered = scores.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order) if by else scores.orderBy(*order)
    text = ordered.select(*by, F.coalesce(F.col("Score").cast("string"), F.lit("")).alias("value"))
    writer = text.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.text(path)


def read_predictions(spark: SparkSession, path: str, by: tuple = ()) -> DataFrame:
    """Read headerless score files under `path` as one Score column in file and
    line order: `position` counts lines from 0 across the files (in path order)
    within each `by` group (partition folders such as model_id=...). An empty
    line is a missing score. Files of any size are read in blocks: lines are numbered
    within their block, and blocks are put in order by file and start."""
    lines = spark.read.text(path).select(
        *by, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.expr("try_cast(nullif(trim(value), '') AS double)").alias("Score"))
    numbered = row_positions(lines, [F.col(c).asc() for c in ("file_path", "block", "line")],
                             part=F.struct("file_path", "block"), partition_by=list(by), name="position")
    return numbered.select(*by, "position", "Score", "file_path")
