"""Column names, horizons and fixed schemas of the market panel."""

from __future__ import annotations

from pyspark.sql import types as T

# Rolling horizons of the traded-value features, counted in rows (trading days).
HORIZONS: tuple[int, ...] = (5, 10, 22, 44, 66, 126, 252, 504, 756)

# (short, long) horizon pairs of the change features, in output order.
PAIRS: tuple[tuple[int, int], ...] = (
    (5, 10), (5, 22), (5, 44), (5, 66),
    (22, 44), (22, 66), (22, 126), (22, 252),
    (66, 126), (66, 252), (66, 504), (66, 756),
    (252, 504), (252, 756),
)

# The six measured fields of a daily bar, as named in the price table.
PRICE_FIELDS: tuple[str, ...] = ("Adj_Close", "Close", "High", "Low", "Open", "Volume")

LABEL = "Log_Return"
KEYS = ("Date", "Symbol")
STRATEGIES = ("LongOnly", "LongTheShort", "LongShort")
METRICS = ("Final-Equity", "Volatility", "Sharpe")
SPLITS = ("train", "validation", "test")


def sum_column(h: int) -> str:
    return f"Currency_Volume_{h}"


def average_column(h: int) -> str:
    return f"Currency_Volume_{h}_avg"


def absolute_column(short: int, long: int) -> str:
    return f"Currency_Volume_Absolute_Chng_{short}_{long}"


def relative_column(short: int, long: int) -> str:
    return f"Currency_Volume_Relative_Chng_{short}_{long}"


def feature_columns(horizons=HORIZONS, pairs=PAIRS) -> list[str]:
    """The model features in table order: symbol index, traded value, its sums,
    then for each pair the absolute change followed by the relative change."""
    cols = ["Symbol_idx", "Currency_Volume"]
    cols += [sum_column(h) for h in horizons]
    for s, l in pairs:
        cols += [absolute_column(s, l), relative_column(s, l)]
    return cols


FEATURES: list[str] = feature_columns()
FEATURE_TABLE: list[str] = [LABEL, "Date", "Symbol", *FEATURES]
NUMERIC_FEATURE_COLUMNS: list[str] = [LABEL, *FEATURES]

QUOTES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("quote_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PRICE_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Symbol", T.StringType()),
    T.StructField("Adj_Close", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

BAR_SCHEMA = T.StructType(PRICE_SCHEMA.fields + [
    T.StructField("batch_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FEATURE_SCHEMA = T.StructType(
    [T.StructField(LABEL, T.DoubleType()), T.StructField("Date", T.DateType()),
     T.StructField("Symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
)

MARKET_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField(LABEL, T.DoubleType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Symbol", T.StringType()),
])

TICKS_SCHEMA = T.StructType([
    T.StructField("tick_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Price", T.DecimalType(18, 4)),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Timestamp", T.TimestampType()),
    T.StructField("Symbol", T.StringType()),
])
