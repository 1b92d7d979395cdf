"""Seeded random stock picking, the benchmark for model scores.

Each run r orders a date's market rows by the MD5 of 'seed|r|Date|Symbol'
(ties by Symbol), so a run is repeatable and does not depend on partitioning or
row order. Runs are a grouping key: all runs are ranked in one query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.numbering import row_positions
from panelspark.operators.portfolio import equity_curves, leg_returns_from, long_leg, short_leg
from panelspark.operators.metrics import average_metrics, metrics_table
from panelspark.schemas import LABEL
from panelspark.session import join_small, materialize


def pick_key(seed: int, run: str = "Simulation", date: str = "Date", symbol: str = "Symbol") -> Column:
    """Lower-case hex MD5 of 'seed|run|yyyy-mm-dd|symbol'."""
    return F.md5(F.concat_ws(
        "|", F.lit(str(seed)), F.col(run).cast("string"), F.date_format(date, "yyyy-MM-dd"), F.col(symbol)
    ))


def with_runs(market: DataFrame, runs: int) -> DataFrame:
    """Each market row once per run, tagged Simulation = 1..runs."""
    if runs < 1:
        raise ValueError("at least one run is needed")
    return market.withColumn("Simulation", F.explode(F.sequence(F.lit(1), F.lit(int(runs)))))


def random_orders(seed: int):
    key = pick_key(seed)
    return [key.asc(), F.col("Symbol").asc()], [key.desc(), F.col("Symbol").desc()]


def picks_within_reach(market: DataFrame, group: str, runs: DataFrame, most: int, seed: int) -> DataFrame:
    """The rows of `market` (with a column `group`, Date, Symbol and the return) that a run of their group can pick:
    those first or last in the run's order among the stocks of their date, at most `most` on either side.

    `runs`: `group`, `_runs` (number of runs) and `_blocks`. Each date's stocks are dealt into so many blocks, and
    each block is put in order in memory, one run after the other, so the rows of all runs are never moved or stored.
    A row that is beyond reach in its block is so in its date; the rows returned still have to be ranked."""
    parts = int(market.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each row makes work for every run: small parts stay apart
    block = F.pmod(F.xxhash64("Symbol"), F.col("_blocks")).alias("_block")
    dealt = join_small(market, runs, group).select(group, "Date", "Symbol", LABEL, "_runs", block).repartition(parts, group, "Date", "_block")
    blocks = dealt.groupBy(group, "Date", "_block").agg(
        F.collect_list(F.struct("Symbol", LABEL)).alias("_rows"), F.max("_runs").alias("_runs"), F.date_format("Date", "yyyy-MM-dd").alias("_day"))
    head = lambda run: F.concat(F.lit(f"{seed}|"), run.cast("string"), F.lit("|"), "_day", F.lit("|"))  # of `pick_key`, once for all stocks
    each = blocks.select(group, "Date", "_rows", F.inline(F.transform(
        F.sequence(F.lit(1), F.col("_runs")), lambda run: F.struct(run.alias("Simulation"), head(run).alias("_head")))))
    keyed = F.transform("_rows", lambda row: F.struct(
        F.md5(F.concat("_head", row["Symbol"])).alias("_key"), row["Symbol"].alias("Symbol"), row[LABEL].alias(LABEL)))
    reached = F.filter(F.sort_array(keyed), lambda _, at: (at < most) | (at >= F.size("_rows") - most))
    return each.select(group, "Simulation", "Date", F.inline(reached)).drop("_key")


def random_ranking(market: DataFrame, runs: int = 5, seed: int = 42) -> DataFrame:
    """1-based rank of every market row within its run and date."""
    expanded = with_runs(market, runs).withColumn("_key", pick_key(seed))
    ranked = row_positions(expanded, [F.col("_key").asc(), F.col("Symbol").asc()],
                           part=F.substring("_key", 1, 2), partition_by=["Simulation", "Date"], name="_pos")
    return ranked.select("Simulation", "Date", "Symbol", (F.col("_pos") + 1).alias("rank"))


def random_legs(market: DataFrame, n: int = 5, runs: int = 5, seed: int = 42) -> DataFrame:
    """Per run and date, the mean log return of the random long and short legs."""
    expanded = with_runs(market, runs)
    long, short = random_orders(seed)
    group = ("Simulation", "Date")
    return leg_returns_from(
        long_leg(expanded, group, long, n), short_leg(expanded, group, short, n, with_rank=False), group
    )


def random_equity_curves(market: DataFrame, n: int = 5, runs: int = 5, seed: int = 42) -> DataFrame:
    """Equity curves of every random run, stacked and tagged by Simulation."""
    return equity_curves(random_legs(market, n, runs, seed), by=("Simulation",))


def per_run_metrics(market: DataFrame, n: int = 5, runs: int = 5, seed: int = 42) -> DataFrame:
    """Final equity, volatility and Sharpe figure of each run."""
    return metrics_table(random_equity_curves(market, n, runs, seed), by=("Simulation",))


def random_baseline(market: DataFrame, n: int = 5, runs: int = 5, seed: int = 42):
    """All run curves and the metrics averaged over runs."""
    legs = materialize(random_legs(market, n, runs, seed), "random-legs")  # ranked once for curves and metrics
    curves = equity_curves(legs, by=("Simulation",))
    return curves, average_metrics(metrics_table(curves, by=("Simulation",)))


def stack_runs(results) -> DataFrame:
    """Union of per-run tables, tagged Simulation = 1..K in the given order."""
    tables = list(results)
    if not tables:
        raise ValueError("no run tables to stack")
    out = tables[0].withColumn("Simulation", F.lit(1))
    for i, t in enumerate(tables[1:], start=2):
        out = out.unionByName(t.withColumn("Simulation", F.lit(i)))
    return out
