"""Summary metrics of equity curves.

Levels are used, not returns, with no annualisation and no risk-free rate:
Final-Equity is the last point, Volatility the sample standard deviation of
the points, and Sharpe (Final-Equity - 1) / Volatility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.schemas import METRICS, STRATEGIES


def curve_summary(curves: DataFrame, by: Sequence[str] = ("model_id",), date: str = "Date",
                  strategies=STRATEGIES) -> DataFrame:
    """One row per group with `final_<s>`, `vol_<s>` and `sharpe_<s>` per strategy."""
    aggs = []
    for s in strategies:
        aggs.append(F.max_by(s, date).alias(f"final_{s}"))
        aggs.append(F.stddev_samp(s).alias(f"vol_{s}"))
    summary = curves.groupBy(*by).agg(*aggs)
    return summary.withColumns({
        f"sharpe_{s}": F.try_divide(F.col(f"final_{s}") - F.lit(1.0), F.col(f"vol_{s}"))
        for s in strategies
    })


def final_equity(curves: DataFrame, by=("model_id",), strategies=STRATEGIES) -> DataFrame:
    """Last value of each curve (null when that point is null)."""
    s = curve_summary(curves, by, strategies=strategies)
    return s.select(*by, *[F.col(f"final_{c}").alias(c) for c in strategies])


def equity_volatility(curves: DataFrame, by=("model_id",), strategies=STRATEGIES) -> DataFrame:
    """Sample standard deviation of each curve's non-null levels."""
    s = curve_summary(curves, by, strategies=strategies)
    return s.select(*by, *[F.col(f"vol_{c}").alias(c) for c in strategies])


def equity_sharpe(curves: DataFrame, by=("model_id",), strategies=STRATEGIES) -> DataFrame:
    """(final - 1) / volatility per curve; null when undefined or volatility is 0."""
    s = curve_summary(curves, by, strategies=strategies)
    return s.select(*by, *[F.col(f"sharpe_{c}").alias(c) for c in strategies])


def metrics_table(curves: DataFrame, by: Sequence[str] = ("model_id",), strategies=STRATEGIES) -> DataFrame:
    """Three rows per group, Metrics = Final-Equity, Volatility, Sharpe; one column per strategy."""
    s = curve_summary(curves, by, strategies=strategies)
    prefixes = ("final", "vol", "sharpe")
    stacked = F.inline(F.array(*[
        F.struct(F.lit(m).alias("Metrics"), *[F.col(f"{p}_{c}").alias(c) for c in strategies])
        for m, p in zip(METRICS, prefixes)
    ]))
    return s.select(*by, stacked)


def average_metrics(per_run: DataFrame, strategies=STRATEGIES, by: Sequence[str] = ()) -> DataFrame:
    """Mean of each metric over runs, nulls skipped (so Sharpe is a mean of ratios)."""
    return per_run.groupBy(*by, "Metrics").agg(*[F.avg(c).alias(c) for c in strategies])


def compare_metrics(model: DataFrame, random: DataFrame, strategies=STRATEGIES) -> DataFrame:
    """One row per model, metric and strategy: model value, random average and excess."""
    def long_form(df, value, keys):
        rows = F.inline(F.array(*[
            F.struct(F.lit(s).alias("strategy"), F.col(s).alias(value)) for s in strategies
        ]))
        return df.select(*keys, rows)

    m = long_form(model, "model", ["model_id", "Metrics"])
    r = long_form(random, "random", ["Metrics"])
    joined = m.join(F.broadcast(r), ["Metrics", "strategy"], "left")
    return joined.select(
        "model_id", "Metrics", "strategy", "model", "random",
        (F.col("model") - F.col("random")).alias("excess"),
    )
