"""Stream price checks into the transaction ledger.

Plain Parquet has no in-place merge, so the ledger is a set of versions: the
existing items as version -1, then one folder per micro-batch with the
transactions it produced. A micro-batch overwrites its own folder, so a replay
after a restart is harmless. Reading resolves each Id to its latest version,
which equals upserting every batch in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators import signals as sg
from panelspark.schemas import TICKS_SCHEMA, TRANSACTION_SCHEMA

BASE_VERSION = -1


def _version_path(root: str, version: int) -> str:
    return f"{root}/version={version}"


def start_ledger(ledger_items: DataFrame, ledger_path: str) -> None:
    """Write the existing items as the ledger's base version."""
    items = ledger_items.select(*TRANSACTION_SCHEMA.fieldNames())
    items.write.mode("overwrite").parquet(_version_path(ledger_path, BASE_VERSION))


def record_batch(batch: DataFrame, batch_id: int, ledger_path: str, quarantine_path: str) -> None:
    """Upsert one micro-batch: its transactions become version `batch_id`;
    its bad messages are set aside under the same id."""
    parsed = sg.checked_ticks(batch).persist()
    try:
        sg.transactions_from(parsed).write.mode("overwrite").parquet(_version_path(ledger_path, batch_id))
        sg.quarantine_from(parsed).write.mode("overwrite").parquet(_version_path(quarantine_path, batch_id))
    finally:
        parsed.unpersist()


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The current ledger: each Id's row from its latest version."""
    schema = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("version", T.IntegerType())])
    versions = spark.read.schema(schema).parquet(ledger_path)
    return sg.latest_per_id(versions, "version")


def compact_ledger(spark: SparkSession, ledger_path: str, compacted_path: str) -> DataFrame:
    """Write the resolved ledger as the base version of a new ledger folder and
    return it. Reading a versioned ledger groups every version by Id; after many
    micro-batches, a stream restarted into the compacted folder reads one
    version plus what arrives afterwards."""
    start_ledger(read_ledger(spark, ledger_path), compacted_path)
    return read_ledger(spark, compacted_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    rows = spark.read.schema("tick_id string, received_at timestamp, reason string, version int").parquet(
        quarantine_path)
    return rows.groupBy("tick_id").agg(
        F.min("received_at").alias("received_at"), F.min_by("reason", "received_at").alias("reason"))


def stream_transactions(spark: SparkSession, ticks_path: str, ledger_path: str, quarantine_path: str,
                        checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from landed tick files (a folder or a glob) into the ledger."""
    reader = spark.readStream.schema(TICKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ticks = reader.parquet(ticks_path)
    writer = (ticks.writeStream
              .foreachBatch(lambda df, batch_id: record_batch(df, batch_id, ledger_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
