"""From the feature table to model data: imputation, scaling and time splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.numbering import row_positions
from panelspark.schemas import FEATURES, LABEL
from panelspark.session import join_small


def as_date(value) -> dt.date:
    """A date from a date or ISO text; None is an error (split dates are required)."""
    if value is None:
        raise ValueError("a split date is required")
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _value_columns(df: DataFrame, skip=("Date", "Symbol")) -> list[str]:
    return [c for c in df.columns if c not in skip]


def impute_group_mean(df: DataFrame, columns=None, by: str = "Symbol", order: str = "Date") -> DataFrame:
    """Fill each null with the mean of the column's non-null values over the
    whole history of its symbol (all dates, the test period included). A column
    with no value for a symbol stays null. The mean is taken over rows sorted by
    date, so it does not depend on the incoming row order; it reuses the
    symbol partitioning of the feature windows. `columns` defaults to every
    column other than Date and Symbol (the label and the 39 features)."""
    columns = _value_columns(df, (order, by)) if columns is None else columns
    whole = Window.partitionBy(by).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled = {c: F.coalesce(F.col(c), F.avg(c).over(whole)) for c in columns}
    return df.withColumns(filled).select(*df.columns)


def minmax_scale(df: DataFrame, columns=None, by: str = "Date") -> DataFrame:
    """(x - min) / (max - min) within each date, for each of `columns`.

    Null when x is null or the column is constant on that date. The per-date
    minima and maxima are a partial aggregate with one row per date; that table
    is broadcast after a size check, so the panel itself is never shuffled by
    date and no date has to fit into one task (beyond the broadcast limit the
    join is salted by symbol, spreading each date over many tasks). `columns` defaults to every
    column after Symbol; the label is left alone."""
    columns = _value_columns(df, (LABEL, by, "Symbol")) if columns is None else columns
    stats = df.groupBy(by).agg(
        *[F.min(c).alias(f"_min_{i}") for i, c in enumerate(columns)],
        *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(columns)],
    )
    joined = join_small(df, stats, by, "left", salt_by="Symbol" if "Symbol" in df.columns else None)
    scaled = {
        c: F.when(
            F.col(f"_max_{i}") > F.col(f"_min_{i}"),
            (F.col(c) - F.col(f"_min_{i}")) / (F.col(f"_max_{i}") - F.col(f"_min_{i}")),
        )
        for i, c in enumerate(columns)
    }
    return joined.withColumns(scaled).select(*df.columns)


def split_label(train_end, validation_end, date: str = "Date"):
    """'train' before train_end, 'validation' before validation_end, else 'test'."""
    t, v = as_date(train_end), as_date(validation_end)
    if t > v:
        raise ValueError("the train end must not be after the validation end")
    d = F.col(date)
    return F.when(d < F.lit(t), "train").when(d < F.lit(v), "validation").otherwise("test")


def time_split(df: DataFrame, train_end, validation_end) -> DataFrame:
    """Add `split`: three half-open date ranges; both cut-offs are required."""
    return df.withColumn("split", split_label(train_end, validation_end))


def backtest_period(df: DataFrame, start) -> DataFrame:
    """Rows from `start` on (inclusive)."""
    return df.where(F.col("Date") >= F.lit(as_date(start)))


def market_data(imputed: DataFrame, start) -> DataFrame:
    """Realised (imputed, unscaled) returns from `start` on: the backtest's market rows."""
    return backtest_period(imputed, start).select(LABEL, "Date", "Symbol")


def index_market_data(market: DataFrame) -> DataFrame:
    """Add the zero-based `Index` of each row in (Date, Symbol) order."""
    numbered = row_positions(market, [F.col("Date").asc(), F.col("Symbol").asc()], part="Date", name="Index")
    return numbered.select("Index", LABEL, "Date", "Symbol")


def model_matrix(df: DataFrame, features=FEATURES) -> DataFrame:
    """Label first, then the features; keys removed (applied only at export)."""
    return df.select(LABEL, *features)


def sort_panel(df: DataFrame) -> DataFrame:
    """Order rows by (Date, Symbol) for export."""
    return df.orderBy("Date", "Symbol")


