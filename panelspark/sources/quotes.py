"""From landed vendor bars to the price panel.

The vendor delivers one row per symbol, day and download batch. A later batch
of a symbol restates its whole history (for example a new adjusted close), so
the panel keeps, per symbol, only the rows of its latest batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.schemas import PRICE_FIELDS
from panelspark.session import join_small

# Vendor column for each price-table column.
VENDOR_NAMES = {
    "Date": "quote_date", "Symbol": "symbol", "Adj_Close": "adj_close", "Close": "close",
    "High": "high", "Low": "low", "Open": "open", "Volume": "volume",
}


def any_price_present(fields=PRICE_FIELDS) -> Column:
    """True when at least one of the six measured fields of a bar is present."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in fields])


def name_bars(quotes: DataFrame) -> DataFrame:
    """Vendor bars under the price table's column names, with batch_id and fetched_at."""
    return quotes.select(
        *[F.col(v).alias(k) for k, v in VENDOR_NAMES.items()], "batch_id", "fetched_at"
    )


def stack_quotes(quotes: DataFrame) -> DataFrame:
    """Name the vendor bars as price rows and drop days on which every price
    field is missing. All batches and repeated rows are kept."""
    return name_bars(quotes).where(any_price_present())


def latest_batches(bars: DataFrame, by: str = "Symbol") -> DataFrame:
    """One row per symbol with its latest batch_id (greatest fetched_at, ties
    broken by the greatest batch_id). The scan is first reduced to one row per
    (symbol, batch) with a hash aggregate on a fixed-width time, combined
    map-side; the pick among a symbol's few batches runs on that small table."""
    batches = bars.groupBy(by, "batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    latest = batches.groupBy(by).agg(F.max(F.struct("fetched_at", "batch_id")).alias("_latest"))
    return latest.select(by, F.col("_latest.batch_id").alias("batch_id"))


def latest_batch(bars: DataFrame, by: str = "Symbol") -> DataFrame:
    """Keep each symbol's rows of its latest batch. The per-symbol table is
    semi-joined back (broadcast after a size check), so older batches are
    dropped before any shuffle of the bars and a symbol downloaded many times
    does not concentrate its rows in one task."""
    return join_small(bars, latest_batches(bars, by), [by, "batch_id"], "left_semi")


def price_panel(quotes: DataFrame) -> DataFrame:
    """The price panel: latest batch per symbol, all-null days dropped, repeated
    rows counted once, one row per (Date, Symbol)."""
    return panel_from_bars(name_bars(quotes))


def panel_from_bars(bars: DataFrame) -> DataFrame:
    """The price panel from named bars (with batch_id and fetched_at). Copies are
    dropped by a partial aggregate before the shuffle, so a large group of
    repeated rows is combined map-side."""
    kept = latest_batch(bars).where(any_price_present())
    return kept.dropDuplicates(["Symbol", "Date"]).select("Date", "Symbol", *PRICE_FIELDS)
