"""Keep the feature table current as vendor download batches land.

State, all under one folder:

- bars/version=<n>/: the raw latest-batch bars of the symbols that micro-batch n brought;
- features/version=<n>/: the feature rows of these symbols, without Symbol_idx;
- index/version=<n>/: after micro-batch n, each symbol seen so far, the version that holds
  its rows, its number of panel rows and its Symbol_idx;
- done/: the numbers of finished micro-batches.

A micro-batch rebuilds only the symbols it brings a batch for (their whole
history, since a restated adjusted close changes old returns). It writes only
into folders of its own version and reads only finished versions, and it counts
from the moment its number is in done/. So it can stop at any point: readers
still see the table as it was, and the replay starts from the same state.
After any run the feature table equals the batch feature job over all quotes
seen so far. The state belongs to the stream's checkpoint: with a new
checkpoint, start a new state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators import features as feat
from panelspark.schemas import BAR_SCHEMA, FEATURE_SCHEMA, FEATURE_TABLE, QUOTES_SCHEMA
from panelspark.session import join_small, materialize
from panelspark.sources.quotes import latest_batch, name_bars, panel_from_bars

SCHEMAS = {
    "bars": BAR_SCHEMA,
    "features": T.StructType([f for f in FEATURE_SCHEMA.fields if f.name != "Symbol_idx"]),
    "index": T.StructType([
        T.StructField("Symbol", T.StringType()),
        T.StructField("stored", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("Symbol_idx", T.DoubleType()),
    ]),
}
START_VERSION = -1


def _write_version(df: DataFrame, state: str, table: str, version: int) -> None:
    df.select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(f"{state}/{table}/version={version}")


def _read_versions(spark: SparkSession, state: str, table: str) -> DataFrame:
    return spark.read.schema(T.StructType([*SCHEMAS[table].fields, T.StructField("version", T.LongType())])).parquet(f"{state}/{table}")


def _finish(spark: SparkSession, state: str, version: int) -> None:
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{state}/done")


def finished_version(spark: SparkSession, state: str) -> int:
    """The number of the last finished micro-batch."""
    return spark.read.schema("version long").parquet(f"{state}/done").agg(F.max("version")).first()[0]


def start_state(spark: SparkSession, state: str) -> None:
    """Create empty state tables; existing state is left as it is."""
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{state}/{table}/version={START_VERSION}")
    _finish(spark, state, START_VERSION)


def read_index(spark: SparkSession, state: str) -> DataFrame:
    """The symbols of the last finished version. Those whose latest batch has no
    valid day have neither rows nor Symbol_idx."""
    last = finished_version(spark, state)
    return _read_versions(spark, state, "index").where(F.col("version") == last).drop("version")


def _current(spark: SparkSession, state: str, table: str, symbols: DataFrame) -> DataFrame:
    """The current rows of `symbols` (rows of the index), with the other columns of `symbols`."""
    return join_small(_read_versions(spark, state, table), symbols.withColumnRenamed("stored", "version"), ["Symbol", "version"])


def read_refreshed_features(spark: SparkSession, state: str) -> DataFrame:
    """The current feature table."""
    symbols = read_index(spark, state).where("Symbol_idx is not null").drop("rows")
    return _current(spark, state, "features", symbols).select(*FEATURE_TABLE)


def refresh_batch(new_quotes: DataFrame, batch_id: int, state: str) -> None:
    """Apply one micro-batch of landed quotes to the state tables; a finished one changes nothing."""
    spark = new_quotes.sparkSession
    if batch_id <= finished_version(spark, state):
        return
    new = materialize(name_bars(new_quotes), "refresh-input")
    touched = new.select("Symbol").distinct()
    previous = read_index(spark, state)
    stored = _current(spark, state, "bars", previous.join(touched, "Symbol", "left_semi").select("Symbol", "stored"))
    bars = latest_batch(stored.select(*BAR_SCHEMA.fieldNames()).unionByName(new)).dropDuplicates()
    _write_version(bars, state, "bars", batch_id)
    panel = panel_from_bars(_read_versions(spark, state, "bars").where(F.col("version") == batch_id).drop("version"))

    kept = previous.join(touched, "Symbol", "left_anti").select("Symbol", "stored", "rows")
    changed = touched.withColumn("stored", F.lit(batch_id).cast("long")).join(feat.symbol_counts(panel), "Symbol", "left")
    symbols = materialize(kept.unionByName(changed), "refresh-symbols")
    numbers = feat.index_counts(symbols.where("rows is not null").select("Symbol", "rows")).select("Symbol", "Symbol_idx")
    _write_version(symbols.join(numbers, "Symbol", "left"), state, "index", batch_id)

    index = touched.withColumn("Symbol_idx", F.lit(None).cast("double"))  # joined in when the table is read
    _write_version(feat.build_features(panel, index=index), state, "features", batch_id)
    _finish(spark, state, batch_id)


def stream_refresh(spark: SparkSession, quotes_path: str, state: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the refresh stream over landed quote files (a folder or a glob)."""
    start_state(spark, state)
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    quotes = reader.parquet(quotes_path)
    writer = (quotes.writeStream.foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, state))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
