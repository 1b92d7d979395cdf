"""Per-symbol features of the price panel.

Every time-series operator here works along a symbol's history ordered by Date,
so the panel is shuffled by Symbol once and all windows share that
partitioning. A symbol's history is bounded by the calendar, so no group grows
with the number of symbols.

Horizons count rows, not calendar days: gaps and halts are ignored. Features use
the same day's prices as the label; this look-ahead is part of the method, so a
backtest built on them is not tradable performance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.numbering import row_positions
from panelspark.schemas import (
    HORIZONS, LABEL, PAIRS, absolute_column, average_column, feature_columns,
    relative_column, sum_column,
)

# Exact fixed-point type used for running sums, so that window sums do not
# depend on summation order and differences of running sums are exact.
EXACT = "decimal(38,10)"


def by_symbol(symbol: str = "Symbol", date: str = "Date") -> Window:
    return Window.partitionBy(symbol).orderBy(date)


def log_returns(panel: DataFrame, price: str = "Adj_Close") -> DataFrame:
    """Log_Return = ln(price / previous row's price) per symbol.

    Null on a symbol's first row, when either price is null, and when the
    ratio is zero or undefined (a zero price)."""
    previous = F.lag(price).over(by_symbol())
    return panel.withColumn(LABEL, F.ln(F.try_divide(F.col(price), previous)))


def currency_volume(panel: DataFrame) -> DataFrame:
    """Traded value: the unadjusted Close times Volume."""
    return panel.withColumn("Currency_Volume", F.col("Close") * F.col("Volume").cast("double"))


def rolling_sums(df: DataFrame, column: str = "Currency_Volume", horizons=HORIZONS) -> DataFrame:
    """Trailing sums of `column` over the current row and the h-1 rows before it.

    Partial windows at the start of a history are kept; nulls are skipped and a
    sum is null only when its whole window is null. Each sum is a difference of
    two exact running sums, so the cost per row does not grow with the horizon
    (a sliding frame re-adds all h rows for every row)."""
    w = by_symbol()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_running = df.withColumns({
        "_run_sum": F.coalesce(F.sum(F.col(column).cast(EXACT)).over(running), F.lit(0).cast(EXACT)),
        "_run_cnt": F.count(column).over(running),
    })
    sums = {}
    for h in horizons:
        window_sum = F.col("_run_sum") - F.coalesce(F.lag("_run_sum", h).over(w), F.lit(0).cast(EXACT))
        window_cnt = F.col("_run_cnt") - F.coalesce(F.lag("_run_cnt", h).over(w), F.lit(0))
        sums[sum_column(h)] = F.when(window_cnt > 0, window_sum.cast("double"))
    return with_running.withColumns(sums).drop("_run_sum", "_run_cnt")


def horizon_averages(df: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Each trailing sum divided by its nominal horizon, also for partial windows."""
    return df.withColumns({average_column(h): F.col(sum_column(h)) / F.lit(float(h)) for h in horizons})


def absolute_changes(df: DataFrame, pairs=PAIRS) -> DataFrame:
    """Short-horizon sum minus long-horizon sum for each pair."""
    return df.withColumns({
        absolute_column(s, l): F.col(sum_column(s)) - F.col(sum_column(l)) for s, l in pairs
    })


def relative_change(short_sum, long_sum, short: int, long: int):
    """(short_sum / short) / (long_sum / long); null when the long sum is 0 or
    either is null. Equal sums (a history of at most `short` rows) give exactly
    long / short rather than a value carrying the rounding of two divisions."""
    ratio = F.try_divide(short_sum / F.lit(float(short)), long_sum / F.lit(float(long)))
    return F.when(long_sum == 0, F.lit(None)).when(short_sum == long_sum, F.lit(long / short)).otherwise(ratio)


def relative_changes(df: DataFrame, pairs=PAIRS) -> DataFrame:
    """Ratio of the short to the long average traded value for each pair."""
    return df.withColumns({
        relative_column(s, l): relative_change(F.col(sum_column(s)), F.col(sum_column(l)), s, l)
        for s, l in pairs
    })


def symbol_counts(panel: DataFrame) -> DataFrame:
    """Number of panel rows per symbol."""
    return panel.groupBy("Symbol").agg(F.count(F.lit(1)).alias("rows"))


def index_symbols(panel: DataFrame) -> DataFrame:
    """Symbol_idx: 0.0 for the symbol with most rows, ties by Symbol (binary order).

    One row per symbol with its row count; only symbols with equal counts are
    numbered together in a task."""
    return index_counts(symbol_counts(panel))


def index_counts(counts: DataFrame) -> DataFrame:
    """Number a (Symbol, rows) table: Symbol_idx by rows descending, then Symbol."""
    numbered = row_positions(counts, [F.col("rows").desc(), F.col("Symbol").asc()], part="rows", descending=True,
                             name="_idx")
    return numbered.select("Symbol", "rows", F.col("_idx").cast("double").alias("Symbol_idx"))


def select_features(df: DataFrame, horizons=HORIZONS, pairs=PAIRS) -> DataFrame:
    """Drop helper and raw price columns and put the label first."""
    return df.select(LABEL, "Date", "Symbol", *feature_columns(horizons, pairs))


def build_features(panel: DataFrame, horizons=HORIZONS, pairs=PAIRS, index: DataFrame | None = None) -> DataFrame:
    """The feature table: label, keys, symbol index, traded value, its trailing
    sums and the change columns. No imputation; nulls stay. `index` (Symbol,
    Symbol_idx) defaults to numbering the symbols of `panel` itself."""
    df = currency_volume(log_returns(panel))
    df = rolling_sums(df, horizons=horizons)
    df = relative_changes(absolute_changes(df, pairs), pairs)
    index = index_symbols(panel) if index is None else index
    df = df.join(index.select("Symbol", "Symbol_idx"), "Symbol", "left")
    return select_features(df, horizons, pairs)
