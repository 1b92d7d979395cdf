"""Score scaled feature rows as they arrive, with a model loaded once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from panelspark.operators import model as ml
from panelspark.schemas import FEATURE_SCHEMA


def stream_scores(spark: SparkSession, features_path: str, model_path: str, out_path: str, checkpoint: str,
                  schema: T.StructType = FEATURE_SCHEMA, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start a stream that scores rows landing under `features_path` into a
    Parquet sink at `out_path`. The file sink and the checkpoint together make
    each row appear exactly once, also across restarts."""
    model = ml.load_model(model_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(features_path)
    writer = (ml.score(model, rows).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
