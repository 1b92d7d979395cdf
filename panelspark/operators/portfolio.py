"""Daily long and short portfolios from scores, and their equity curves.

Per group (a model and a date, or a random run and a date) rows are ordered;
the long leg is the first N rows and the short leg the last N, so the legs
overlap when a date has fewer than 2N rows. Each leg is cut with a
`row_number() <= N` filter, which Spark plans as a WindowGroupLimit: every map
task keeps only its N best rows per group before the shuffle, so a date's rows
never have to meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schemas import LABEL

# Exact type for leg averages: equal legs give equal means whatever the row order.
LEG_SUM_TYPE = "decimal(38,18)"
# Model ids are expanded onto market rows in groups of this many per pass.
MODEL_CHUNK = 256


def _check_n(n: int) -> int:
    if n is None or int(n) < 1:
        raise ValueError("a portfolio leg needs at least one stock")
    return int(n)


def nan_as_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """One score per (model_id, Date, Symbol): the latest by scored_at; NaN is null."""
    latest = model_scores.groupBy("model_id", "score_date", "symbol").agg(
        F.max_by("score", "scored_at").alias("Score")
    )
    return latest.select(
        "model_id", F.col("score_date").alias("Date"), F.col("symbol").alias("Symbol"),
        nan_as_null(F.col("Score")).alias("Score"),
    )


def model_ids(scores: DataFrame) -> list[str]:
    """The distinct model ids of a score table (one small aggregate)."""
    return sorted(r[0] for r in scores.select("model_id").distinct().collect() if r[0] is not None)


def for_each_model(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Repeat every row once per model id, tagged with `model_id`."""
    ids = list(ids)
    if not ids:
        return df.withColumn("model_id", F.lit(None).cast("string")).limit(0)
    parts = []
    for i in range(0, len(ids), MODEL_CHUNK):
        chunk = F.array(*[F.lit(m) for m in ids[i:i + MODEL_CHUNK]])
        parts.append(df.withColumn("model_id", F.explode(chunk)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_scores(market: DataFrame, scores: DataFrame, ids: Sequence[str] | None = None) -> DataFrame:
    """Every market row once per model, with that model's score for the same
    Date and Symbol, else null. Scores without a market row are dropped."""
    ids = model_ids(scores) if ids is None else ids
    expanded = for_each_model(market, ids)
    joined = expanded.join(scores, ["model_id", "Date", "Symbol"], "left")
    return joined.select("model_id", "Date", "Symbol", LABEL, "Score")


def attach_scores_by_position(indexed_market: DataFrame, listed_scores: DataFrame,
                              ids: Sequence[str] | None = None) -> DataFrame:
    """Pair keyless score lists with the market rows by position, per model:
    row i of the market rows (their `Index`) meets score i of the model's list
    (`model_id`, `Index`, `Score`); the shorter side is padded with nulls."""
    ids = model_ids(listed_scores) if ids is None else ids
    paired = for_each_model(indexed_market, ids).join(
        listed_scores.select("model_id", "Index", "Score"), ["model_id", "Index"], "full_outer")
    return paired.select("model_id", "Index", LABEL, "Date", "Symbol", "Score")


def score_order(score: str = "Score", symbol: str = "Symbol") -> tuple[list[Column], list[Column]]:
    """Long order (score descending, missing last, ties by symbol) and its reverse."""
    long = [F.col(score).desc_nulls_last(), F.col(symbol).asc()]
    short = [F.col(score).asc_nulls_first(), F.col(symbol).desc()]
    return long, short


def long_leg(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows of each group under `order`, with their 1-based `rank`."""
    n = _check_n(n)
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rn).where(F.col("rank") <= n)


def short_leg(df: DataFrame, group: Sequence[str], reverse_order: Sequence[Column], n: int,
              with_rank: bool = True) -> DataFrame:
    """The last n rows of each group, found as the first n of the reversed order;
    with `with_rank`, `rank` is their 1-based position in the forward order
    (count - k + 1), which needs the group sizes from a partial aggregate."""
    n = _check_n(n)
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*reverse_order))
    tail = df.withColumn("_from_end", rn).where(F.col("_from_end") <= n)
    if not with_rank:
        return tail.drop("_from_end")
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = tail.join(counts, list(group)).withColumn(
        "rank", (F.col("_rows") - F.col("_from_end") + 1).cast("int")
    )
    return ranked.drop("_from_end", "_rows")


def top_n(attached: DataFrame, n: int = 5, group=("model_id", "Date")) -> DataFrame:
    """Long leg per model and date: the n highest scores, missing scores last."""
    long, _ = score_order()
    legs = long_leg(attached, group, long, n)
    return legs.select(*group, "Symbol", "Score", "rank")


def bottom_n(attached: DataFrame, n: int = 5, group=("model_id", "Date")) -> DataFrame:
    """Short leg per model and date: the last n rows of the same order."""
    _, short = score_order()
    legs = short_leg(attached, group, short, n)
    return legs.select(*group, "Symbol", "Score", "rank")


def leg_returns_from(long_rows: DataFrame, short_rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Mean log return of each leg per group (nulls skipped) and their difference."""
    tagged = long_rows.select(*group, LABEL, F.lit(True).alias("_is_long")).unionByName(
        short_rows.select(*group, LABEL, F.lit(False).alias("_is_long"))
    )
    exact = F.col(LABEL).cast(LEG_SUM_TYPE)
    legs = tagged.groupBy(*group).agg(
        F.avg(F.when(F.col("_is_long"), exact)).cast("double").alias("Longs"),
        F.avg(F.when(~F.col("_is_long"), exact)).cast("double").alias("Shorts"),
    )
    return legs.withColumn("LongShort", F.col("Longs") - F.col("Shorts"))


def leg_returns(attached: DataFrame, n: int = 5, group=("model_id", "Date"),
                orders: tuple | None = None) -> DataFrame:
    """Per group, the mean log return of the long and short legs and their difference."""
    long, short = orders or score_order()
    return leg_returns_from(
        long_leg(attached, group, long, n), short_leg(attached, group, short, n, with_rank=False), group
    )


def equity_curves(legs: DataFrame, by: Sequence[str] = ("model_id",), date: str = "Date") -> DataFrame:
    """Compound leg returns into LongOnly, LongTheShort and LongShort curves.

    exp(running sum) in date order, with no starting row and no costs. A null
    return gives a null point and is left out of later sums."""
    w = Window.partitionBy(*by).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curves = {}
    for src, dst in (("Longs", "LongOnly"), ("Shorts", "LongTheShort"), ("LongShort", "LongShort")):
        running = F.sum(F.coalesce(F.col(src), F.lit(0.0))).over(w)
        curves[dst] = F.when(F.col(src).isNotNull(), F.exp(running))
    return legs.select(*by, date, *[c.alias(k) for k, c in curves.items()])
