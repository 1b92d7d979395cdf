"""Scores as they were known when a position had to be taken.

A return on a market date runs from the market date before it. The position is taken at the end of
that earlier date, so only scores written by then count, and only for days before the return's own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.portfolio import for_each_model, nan_as_null
from panelspark.schemas import LABEL
from panelspark.session import join_small


def market_calendar(dates: DataFrame) -> DataFrame:
    """For each calendar day up to the last market date: `session`, the first market date on or after
    it, and `following`, the market date after that. `dates` has one column, Date, without repeats."""
    order = Window.orderBy("Date")  # one row for each market date
    after = F.date_add(F.lag("Date").over(order), 1)
    days = dates.select("Date", F.lead("Date").over(order).alias("following"), F.coalesce(after, F.col("Date")).alias("_from"))
    return days.select(F.explode(F.sequence("_from", "Date")).alias("day"), F.col("Date").alias("session"), "following")


def known_from(model_scores: DataFrame, dates: DataFrame) -> DataFrame:
    """Add to each score the first market date whose return it can decide: `Date`. Scores that come too
    late for the last market date are dropped."""
    calendar = market_calendar(dates)
    first = F.lit(dates.agg(F.min("Date")).first()[0]).cast("date")
    day = F.to_date(F.to_utc_timestamp("scored_at", F.current_timezone()))
    scores = model_scores.withColumn("_written", F.greatest(day, first)).withColumn("_next", F.greatest(F.date_add("score_date", 1), first))
    written = calendar.select(F.col("day").alias("_written"), F.col("following").alias("_open")).where("_open is not null")
    later = calendar.select(F.col("day").alias("_next"), F.col("session").alias("_later"))
    scores = join_small(join_small(scores, written, "_written"), later, "_next")
    return scores.withColumn("Date", F.greatest("_open", "_later")).select(*model_scores.columns, "Date")


def attach_known_scores(market: DataFrame, known: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every market row once per model, with the symbol's known score of the latest score_date (then the
    latest scored_at), however old. `known` comes from `known_from`.

    Scores and market rows of a model and symbol are sorted by date together, and the greatest score
    so far is carried forward: one sort, however many scores a symbol has."""
    score = F.struct("score_date", "scored_at", nan_as_null(F.col("score")).alias("Score"))
    events = known.select("model_id", F.col("symbol").alias("Symbol"), "Date", score.alias("_score"), F.lit(None).cast("double").alias(LABEL),
                          F.lit(False).alias("_row"))
    rows = for_each_model(market.select("Date", "Symbol", LABEL), ids).select(
        "model_id", "Symbol", "Date", F.lit(None).cast(events.schema["_score"].dataType).alias("_score"), LABEL, F.lit(True).alias("_row"))
    so_far = Window.partitionBy("model_id", "Symbol").orderBy("Date", "_row").rowsBetween(Window.unboundedPreceding, 0)
    carried = events.unionByName(rows).withColumn("_latest", F.max("_score").over(so_far))
    return carried.where("_row").select("model_id", "Date", "Symbol", LABEL, F.col("_latest.Score").alias("Score"))
